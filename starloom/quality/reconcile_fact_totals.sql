WITH judged AS (
    SELECT year(date)::INT AS year,
        date IS NOT NULL AND located.business_id IS NOT NULL AS for_business,
        date IS NOT NULL AND raw_users.user_id IS NOT NULL AS for_user,
        greatest((SELECT count(*) FROM raw_keywords k WHERE k.review_id = r.review_id), 1) AS lists
    FROM raw_reviews r LEFT JOIN located USING (business_id) LEFT JOIN raw_users USING (user_id)
)
SELECT year, count(*) AS source_reviews,
    count(*) FILTER (NOT for_business) AS lost_by_business,
    sum(if(for_business, lists - 1, 0))::BIGINT AS extra_by_keywords,
    source_reviews - lost_by_business + extra_by_keywords AS in_business_facts,
    count(*) FILTER (NOT for_user) AS lost_by_user,
    source_reviews - lost_by_user AS in_users_facts
FROM judged
GROUP BY year
