SELECT user_id, year, review_count, average_stars, business_count, reactions_count
FROM user_facts
WHERE edition = 'source' AND year IS NOT NULL
