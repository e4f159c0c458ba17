SELECT business_id, date::DATE AS day, count(*) AS tip_count,
    count(*) FILTER (received_at > date + INTERVAL 24 HOURS) AS late_count,
    coalesce(sum(compliment_count), 0)::BIGINT AS compliment_count
FROM kept_tips
WHERE origin = 'tip_line' AND date IS NOT NULL
GROUP BY ALL
