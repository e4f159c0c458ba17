SELECT row_number() OVER (ORDER BY date NULLS LAST, review_id)::INT AS position, *
FROM raw_reviews
QUALIFY position <= 10
