SELECT business_id, date::DATE + to_hours(hour(date) // 6 * 6 - earlier) AS period_start,
    count(*) AS review_count, count(*) FILTER (stars <= 2) AS low_count
FROM dated_reviews, unnest([0, 6, 12, 18]) AS shifts (earlier)
WHERE business_id IS NOT NULL AND stars IS NOT NULL
GROUP BY ALL
HAVING low_count >= 5 AND 2 * low_count >= review_count
