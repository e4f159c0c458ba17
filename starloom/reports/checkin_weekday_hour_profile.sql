SELECT business_id, isodow(time)::INT AS weekday, hour(time)::INT AS hour,
    count(*) AS checkin_count, count(*) / sum(count(*)) OVER (PARTITION BY business_id) AS share
FROM checkins
WHERE has_clock
GROUP BY business_id, weekday, hour
