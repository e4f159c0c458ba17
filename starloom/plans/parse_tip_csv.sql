SELECT line_id,
    CASE WHEN fields IS NULL THEN 'bad' WHEN origin IS NULL THEN 'header' ELSE 'ok' END AS status,
    user_id, business_id, text, date, compliment_count
FROM tip_fields LEFT JOIN converted USING (line_id)
