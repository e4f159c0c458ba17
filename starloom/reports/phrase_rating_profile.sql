WITH review_phrases AS (
    SELECT DISTINCT review_id, regexp_replace(trim(lower(entry), ' '), ' +', ' ', 'g') AS phrase
    FROM raw_keywords, unnest(keywords) AS entries (entry)
)
SELECT phrase, count(*) AS review_count, count(DISTINCT business_id) AS business_count,
    avg(stars) AS average_stars, count(*) FILTER (stars <= 2) / count(*) AS low_share
FROM raw_reviews JOIN review_phrases USING (review_id)
WHERE stars IS NOT NULL AND phrase <> ''
GROUP BY phrase
HAVING count(*) >= 5
