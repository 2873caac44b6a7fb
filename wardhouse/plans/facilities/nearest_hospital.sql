SELECT id, nearest.other_id AS hospital_id, nearest.distance_km AS distance_km
FROM (
    SELECT id,
        min(struct_pack(distance_km, other_id)) FILTER (other_description = 'Hospital' AND other_id <> id) AS nearest
    FROM facility_distance GROUP BY id
)
