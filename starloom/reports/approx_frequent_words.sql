SELECT year, word, count(*) AS estimated_count,
    sum(count(*)) OVER (PARTITION BY year)::BIGINT AS total_words
FROM (SELECT year, unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM dated_reviews)
WHERE len(word) >= 3 AND word NOT IN (SELECT word FROM stop_words)
GROUP BY year, word
QUALIFY 500 * estimated_count >= total_words
