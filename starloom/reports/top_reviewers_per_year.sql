SELECT year,
    row_number() OVER (
        PARTITION BY year
        ORDER BY coalesce(reactions_count, 0) DESC, review_count DESC, user_id)::INT AS position,
    user_id, name, review_count, coalesce(reactions_count, 0) AS reactions_count
FROM user_review_years JOIN raw_users USING (user_id)
WHERE edition = 'source' AND year IS NOT NULL
QUALIFY position <= 100
