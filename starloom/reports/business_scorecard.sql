SELECT b.business_id, name, is_open, count(review_id) AS review_count,
    count(*) FILTER (stars = 1) AS stars_1,
    count(*) FILTER (stars = 2) AS stars_2,
    count(*) FILTER (stars = 3) AS stars_3,
    count(*) FILTER (stars = 4) AS stars_4,
    count(*) FILTER (stars = 5) AS stars_5,
    avg(stars) AS average_stars, max(date) AS last_review_at,
    (SELECT count(*) FROM raw_tips t WHERE t.business_id = b.business_id AND t.user_id <> '')
        AS tip_count,
    (SELECT count(*) FROM checkins c WHERE c.business_id = b.business_id) AS checkin_count
FROM businesses b LEFT JOIN raw_reviews USING (business_id)
GROUP BY b.business_id, name, is_open
