SELECT v.*, count(review_id) AS review_count, avg(stars) AS average_stars
FROM business_versions v
LEFT JOIN current_reviews r ON r.business_id = v.business_id
    AND date >= coalesce(valid_from, '-infinity') AND date < coalesce(valid_to, 'infinity')
GROUP BY ALL
