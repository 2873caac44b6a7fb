-- By brute force, the great-circle distance between every two located rows of the facility dimension.
WITH located AS (
    FROM medical_facility
    WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND NOT (latitude = 0 AND longitude = 0)
)
SELECT a.id, b.id AS other_id, b.description AS other_description,
    2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
    ))) AS distance_km
FROM located a, located b
