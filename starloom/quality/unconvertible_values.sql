SELECT if(origin = 'tip', 'raw_tips', 'raw_checkins') AS source_table, 'date' AS column_name,
    date_text AS raw_value, count(*) AS occurrences
FROM converted
WHERE origin <> 'tip_line' AND date_text IS NOT NULL AND date IS NULL
GROUP BY ALL
UNION ALL
SELECT 'raw_tips', 'compliment_count', count_text, count(*)
FROM converted
WHERE origin = 'tip' AND count_text IS NOT NULL AND compliment_count IS NULL
GROUP BY ALL
