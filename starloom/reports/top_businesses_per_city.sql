SELECT state, city, year,
    row_number() OVER (
        PARTITION BY state, city, year
        ORDER BY avg(stars) DESC, count(stars) DESC, business_id)::INT AS position,
    business_id, name, count(stars) AS rated_reviews, avg(stars) AS average_stars
FROM dated_reviews JOIN located USING (business_id)
GROUP BY state, city, year, business_id, name
HAVING count(stars) >= 5
QUALIFY position <= 10
