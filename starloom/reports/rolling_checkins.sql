SELECT business_id, day, checkin_count,
    sum(checkin_count) OVER (timeline RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS last_7_days,
    sum(checkin_count) OVER (timeline RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT AS last_28_days,
    row_number() OVER (PARTITION BY business_id, run ORDER BY day)::INT AS streak_days
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY business_id ORDER BY day)::INT AS run
    FROM checkin_days
    WHERE day IS NOT NULL)
WINDOW timeline AS (PARTITION BY business_id ORDER BY day)
