SELECT review_id, r.business_id, stars,
    coalesce(sum(checkin_count) FILTER (day < date::DATE), 0)::BIGINT AS checkins_before,
    coalesce(sum(checkin_count) FILTER (day > date::DATE), 0)::BIGINT AS checkins_after
FROM dated_reviews r
LEFT JOIN checkin_days c ON c.business_id = r.business_id AND abs(day - date::DATE) <= 7
WHERE r.business_id IS NOT NULL
GROUP BY ALL
