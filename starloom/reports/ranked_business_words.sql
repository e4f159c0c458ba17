SELECT business_id, year, word_rank, word, word_count
FROM top_words JOIN located USING (business_id)
WHERE edition = 'source'
ORDER BY business_id, word_rank, year
