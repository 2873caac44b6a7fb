SELECT id, count(*) AS row_count, count(DISTINCT (name, description, latitude, longitude, zip_code)) AS version_count,
    count(*) FILTER (
        (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) IS NOT TRUE OR latitude = 0 AND longitude = 0
    ) AS unlocated_rows,
    count(*) FILTER (regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?') IS NOT TRUE) AS bad_zip_rows
FROM medical_facility
GROUP BY id
HAVING id IS NULL OR row_count > 1 OR unlocated_rows > 0 OR bad_zip_rows > 0
