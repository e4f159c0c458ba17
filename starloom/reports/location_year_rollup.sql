SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
    state, city, year, count(*) AS review_count, count(DISTINCT business_id) AS business_count,
    count(DISTINCT user_id) AS reviewer_count, avg(stars) AS average_stars
FROM dated_reviews JOIN located USING (business_id)
GROUP BY year, ROLLUP (state, city)
