SELECT review_id, user_id, business_id, date, stars, cool, funny, useful, change_id
FROM current_reviews
