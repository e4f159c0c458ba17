SELECT user_id, year,
    coalesce(review_count, 0) AS review_count,
    coalesce(average_stars, 0) AS average_stars,
    coalesce(business_count, 0) AS business_count,
    coalesce(reactions_count, 0) AS reactions_count,
    coalesce(compliment_count, 0) AS compliment_count,
    coalesce(tip_count, 0) AS tip_count
FROM (SELECT * FROM user_review_years WHERE edition = 'source' AND year IS NOT NULL)
FULL JOIN user_tip_years USING (user_id, year)
WHERE user_id IN (SELECT user_id FROM raw_users)
