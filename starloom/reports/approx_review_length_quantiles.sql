SELECT year, stars, review_count, short_count,
    lengths[(50 * review_count + 99) // 100] AS p50,
    lengths[(90 * review_count + 99) // 100] AS p90,
    lengths[(99 * review_count + 99) // 100] AS p99
FROM (
    SELECT year(date)::INT AS year, stars, count(*) AS review_count,
        count(*) FILTER (word_count < 30) AS short_count,
        list(word_count ORDER BY word_count) AS lengths
    FROM review_lengths
    GROUP BY ALL)
