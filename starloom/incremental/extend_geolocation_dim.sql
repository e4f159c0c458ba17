SELECT row_number() OVER (ORDER BY is_new, state NULLS FIRST, city)::INT AS geolocation_id, *
FROM (
    SELECT state, city, bool_and(line_id IS NOT NULL) AS is_new
    FROM (FROM businesses UNION ALL BY NAME FROM business_records)
    WHERE city <> ''
    GROUP BY ALL)
