SELECT review_id, word_count, word_count >= 30 AS eligible FROM review_lengths
