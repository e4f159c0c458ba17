WITH
readings AS (
    SELECT *, abs(north) <= 90 AND abs(east) <= 180 AND (north <> 0 OR east <> 0) AS on_map
    FROM businesses,
        LATERAL (VALUES (false, latitude, longitude), (true, longitude, latitude))
            AS orders (swapped, north, east)
),
cells AS (
    SELECT state, city, grouping(city) = 1 AS of_state, count(*) AS n,
        radians(avg(north)) AS lat, radians(avg(east)) AS lon
    FROM readings
    WHERE on_map AND NOT swapped
    GROUP BY state, floor(north), floor(east), ROLLUP (city)
),
centers AS (
    SELECT * FROM cells
    WHERE regexp_matches(if(of_state, state, city), '[^\pZ\x09-\x0d\x1c-\x1f\x85]')
    WINDOW rivals AS (
        PARTITION BY state, city, of_state
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY n > coalesce(if(of_state, max(n) OVER rivals, sum(n) OVER rivals), 1)
),
judged AS (
    SELECT readings.*, of_state, on_map AND cos(if(of_state, 1500000, 100000) / 6371000)
        <= sin(lat) * sin(radians(north))
        + cos(lat) * cos(radians(north)) * cos(radians(east) - lon) AS fits
    FROM readings LEFT JOIN centers
        ON readings.state = centers.state AND (of_state OR readings.city = centers.city)
    QUALIFY row_number() OVER (PARTITION BY business_id, swapped ORDER BY of_state) = 1
)
SELECT business_id, state, city, latitude, longitude,
    CASE
        WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
        WHEN bool_or(fits AND NOT swapped) THEN NULL
        WHEN bool_or(fits) THEN 'swapped'
        WHEN NOT bool_or(on_map AND NOT swapped) THEN 'off_the_map'
        WHEN bool_or(of_state) THEN 'far_from_state'
        WHEN count(of_state) > 0 THEN 'far_from_city'
    END AS problem
FROM judged
GROUP BY business_id, state, city, latitude, longitude
HAVING problem IS NOT NULL
