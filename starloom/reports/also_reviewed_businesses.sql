WITH audience AS (
    SELECT business_id, user_id, count(*) OVER (PARTITION BY business_id) AS size
    FROM raw_reviews JOIN businesses USING (business_id)
    WHERE user_id IS NOT NULL
    GROUP BY business_id, user_id
)
SELECT a.business_id,
    row_number() OVER (
        PARTITION BY a.business_id ORDER BY count(*) DESC, b.business_id)::INT AS position,
    b.business_id AS other_business_id, count(*) AS shared_reviewers,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.business_id <> b.business_id
GROUP BY a.business_id, a.size, b.business_id, b.size
HAVING count(*) >= 2
QUALIFY position <= 10
