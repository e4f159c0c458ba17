WITH
uses AS (SELECT year, review_id, word FROM dated_reviews JOIN review_words USING (review_id)),
totals AS (SELECT year, count(DISTINCT review_id) AS n FROM uses GROUP BY ALL),
counts AS (SELECT year, word, count(*) AS n FROM uses GROUP BY ALL)
SELECT c.year, c.word, c.n AS review_count, c.n / total.n AS share,
    coalesce(earlier.n, 0) AS previous_count, previous_count / earlier_total.n AS previous_share
FROM counts c
JOIN totals total ON total.year = c.year
JOIN totals earlier_total ON earlier_total.year = c.year - 1
LEFT JOIN counts earlier ON earlier.year = c.year - 1 AND earlier.word = c.word
WHERE c.n >= 5 AND c.n * earlier_total.n >= 2 * previous_count * total.n
