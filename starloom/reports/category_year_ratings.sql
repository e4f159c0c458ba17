WITH labels AS (
    SELECT DISTINCT business_id, trim(label, ' ') AS category
    FROM businesses, unnest(string_split(categories, ',')) AS pieces (label)
)
SELECT category, year, count(DISTINCT business_id) AS business_count, count(*) AS review_count,
    avg(stars) AS average_stars
FROM dated_reviews JOIN labels USING (business_id)
WHERE category <> ''
GROUP BY ALL
