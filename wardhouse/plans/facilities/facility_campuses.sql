WITH RECURSIVE link AS (
    SELECT DISTINCT id, other_id FROM facility_distance WHERE distance_km <= 0.25
), reach AS (
    FROM link
    UNION
    SELECT reach.id, link.other_id FROM reach JOIN link ON reach.other_id = link.id
)
SELECT id, min(other_id) AS campus_id, count(*) AS campus_size FROM reach GROUP BY id
