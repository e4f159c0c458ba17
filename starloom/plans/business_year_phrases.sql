SELECT business_id, year, review_count, stars,
    list_sort(list_distinct(phrases))
        || if(list_count(phrases) < len(phrases), [NULL], [])::VARCHAR[] AS keywords
FROM business_years
WHERE edition = 'source'
