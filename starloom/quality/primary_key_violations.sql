SELECT 'business' AS table_name, business_id AS key_id, 'repeated' AS problem, count(*) AS row_count
FROM raw_business
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'reviews', review_id, 'repeated', count(*)
FROM (SELECT review_id FROM raw_reviews UNION ALL SELECT review_id FROM review_feed)
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'checkins', business_id, 'null_key', 1 FROM checkin_days WHERE day IS NULL
UNION ALL
SELECT 'users_facts', user_id, 'null_key', 1
FROM user_facts
WHERE edition = 'source' AND year IS NULL
