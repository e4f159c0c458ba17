SELECT line_id, business_id IS NOT NULL AS valid, business_records.* EXCLUDE (line_id, received_at)
FROM business_feed LEFT JOIN business_records USING (line_id)
