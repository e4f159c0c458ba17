WITH
candidates AS (
    SELECT 'reviews' AS table_name, review_id, user_id, business_id, date FROM raw_reviews
    UNION ALL BY NAME
    SELECT 'tips' AS table_name, user_id, business_id, date FROM converted
    WHERE origin = 'tip' AND user_id <> '' AND business_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'checkins' AS table_name, business_id, day::TIMESTAMP AS date,
        checkin_count::INT AS checkins_count
    FROM checkin_days WHERE day IS NOT NULL
),
-- A parent is usable from step 0, the load, or from step 1, the deliveries; 2 stands for never.
business_steps AS (
    SELECT business_id, min((line_id IS NOT NULL)::INT) AS known,
        min((line_id IS NOT NULL)::INT) FILTER (city <> '' AND state IS NOT NULL) AS placed
    FROM all_business_records GROUP BY business_id
),
user_steps AS (
    SELECT user_id, (user_id NOT IN (SELECT user_id FROM raw_users))::INT AS joined FROM current_users
),
judged AS (
    SELECT candidates.*, greatest(
        if(user_id IS NULL, 0, coalesce(joined, 2)),
        if(business_id IS NULL, 0, coalesce(if(table_name = 'tips', placed, known), 2))) AS step
    FROM candidates LEFT JOIN user_steps USING (user_id) LEFT JOIN business_steps USING (business_id)
)
SELECT * EXCLUDE (step), step = 1 AS released FROM judged WHERE step > 0
