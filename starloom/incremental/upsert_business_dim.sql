SELECT business_id, address, categories, is_open, latitude, longitude, name, postal_code,
    friday, monday, saturday, sunday, thursday, tuesday, wednesday, line_id
FROM (SELECT * EXCLUDE (hours), hours.* FROM businesses UNION ALL BY NAME FROM business_records)
QUALIFY row_number() OVER (
    PARTITION BY business_id ORDER BY received_at DESC NULLS LAST, line_id DESC) = 1
