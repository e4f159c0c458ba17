WITH
activity AS (
    SELECT business_id, date_trunc('month', date)::DATE AS month, kind
    FROM (
        SELECT business_id, date, 'review' AS kind FROM raw_reviews
        UNION ALL
        SELECT business_id, date, origin
        FROM converted
        WHERE origin = 'checkin' OR origin = 'tip' AND user_id <> '')
    WHERE date IS NOT NULL AND business_id IN (SELECT business_id FROM businesses)
),
months AS (
    SELECT business_id,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM activity
    GROUP BY business_id
)
SELECT business_id, month, count(*) FILTER (kind = 'review') AS review_count,
    count(*) FILTER (kind = 'tip') AS tip_count, count(*) FILTER (kind = 'checkin') AS checkin_count
FROM months LEFT JOIN activity USING (business_id, month)
GROUP BY ALL
