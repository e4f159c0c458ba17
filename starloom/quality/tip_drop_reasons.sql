SELECT
    CASE
        WHEN coalesce(raw_tips.user_id, '') = '' THEN 'no_author'
        WHEN businesses.business_id IS NULL THEN 'unknown_business'
        WHEN coalesce(city, '') = '' OR state IS NULL THEN 'unlocated_business'
        WHEN raw_users.user_id IS NULL THEN 'unknown_author'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS tip_count, count(DISTINCT raw_tips.business_id) AS business_count
FROM raw_tips LEFT JOIN businesses USING (business_id) LEFT JOIN raw_users USING (user_id)
GROUP BY outcome
