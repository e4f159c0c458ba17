WITH
places AS (
    SELECT business_id, latitude, longitude, trim(piece, ' ') AS label
    FROM businesses, unnest(string_split(categories, ',')) AS pieces (piece)
    WHERE is_open = 1 AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND (latitude <> 0 OR longitude <> 0) AND label <> ''
),
pairs AS (
    SELECT DISTINCT a.business_id, b.business_id AS competitor_id,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS distance_m
    FROM places a
    JOIN places b ON a.label = b.label AND a.business_id <> b.business_id
)
SELECT business_id,
    row_number() OVER (
        PARTITION BY business_id ORDER BY distance_m, competitor_id)::INT AS position,
    competitor_id, distance_m
FROM pairs
WHERE distance_m <= 500
QUALIFY position <= 5
