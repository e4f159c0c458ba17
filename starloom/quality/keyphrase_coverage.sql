SELECT year, count(*) AS review_count, count(*) FILTER (word_count >= 30) AS long_enough,
    count(*) FILTER (word_count >= 30 AND lists = 0) AS awaiting_extraction,
    count(*) FILTER (lists > 0 AND filled = 0) AS only_empty_lists,
    count(*) FILTER (lists > 1) AS several_lists
FROM (
    SELECT r.review_id, year(date)::INT AS year, word_count, count(k.review_id) AS lists,
        count(*) FILTER (len(keywords) > 0) AS filled
    FROM review_lengths r LEFT JOIN raw_keywords k ON k.review_id = r.review_id
    GROUP BY ALL)
GROUP BY year
