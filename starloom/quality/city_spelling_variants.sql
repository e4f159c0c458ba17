SELECT *, first(city) OVER variants AS usual_city,
    first(business_count) OVER variants AS usual_count
FROM (SELECT state, city, count(*) AS business_count FROM located GROUP BY ALL)
WINDOW variants AS (
    PARTITION BY state, regexp_extract_all(lower(city), '[^\pZ\x09-\x0d\x1c-\x1f\x85]+')
    ORDER BY business_count DESC, city)
QUALIFY city <> usual_city
