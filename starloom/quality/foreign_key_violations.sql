WITH
mentioned (table_name, column_name, missing_id) AS (
    SELECT 'reviews', 'business_id', business_id FROM raw_reviews
    UNION ALL SELECT 'reviews', 'user_id', user_id FROM raw_reviews
    UNION ALL SELECT 'tips', 'user_id', user_id FROM kept_tips WHERE origin = 'tip'
    UNION ALL SELECT 'checkins', 'business_id', business_id FROM checkin_days
),
known (column_name, missing_id) AS (
    SELECT 'business_id', business_id FROM businesses
    UNION ALL SELECT 'user_id', user_id FROM raw_users
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM mentioned ANTI JOIN known USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
