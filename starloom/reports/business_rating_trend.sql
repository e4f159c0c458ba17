SELECT y.business_id, y.year,
    count(*) FILTER (r.year = y.year) AS review_count,
    avg(r.stars) FILTER (r.year = y.year) AS stars,
    avg(r.stars) FILTER (r.year = y.year - 1) AS previous_stars,
    count(*) AS reviews_to_date,
    avg(r.stars) AS stars_to_date
FROM (SELECT DISTINCT business_id, year FROM dated_reviews JOIN businesses USING (business_id)) y
JOIN dated_reviews r ON r.business_id = y.business_id AND r.year <= y.year
GROUP BY ALL
