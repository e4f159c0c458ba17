SELECT state, city,
    row_number() OVER (PARTITION BY state, city ORDER BY count(*) DESC, word)::INT AS position,
    word, count(*) AS review_count, avg(stars) AS average_stars
FROM raw_reviews JOIN located USING (business_id) JOIN review_words USING (review_id)
GROUP BY state, city, word
QUALIFY position <= 15
