SELECT business_id, year(date)::INT AS year, count(*) AS review_count, avg(stars) AS stars
FROM current_reviews
WHERE business_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
