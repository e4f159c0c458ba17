SELECT cohort_year, year, cohort_size, count(DISTINCT user_id) AS active_users,
    count(*) AS review_count, count(DISTINCT user_id) / cohort_size AS retention
FROM (
    SELECT user_id, year(member_since)::INT AS cohort_year,
        count(*) OVER (PARTITION BY year(member_since)) AS cohort_size
    FROM raw_users)
JOIN dated_reviews USING (user_id)
WHERE year >= cohort_year
GROUP BY cohort_year, year, cohort_size
