SELECT facility_id AS id, facility_name AS name, description, facility_latitude AS latitude,
    facility_longitude AS longitude, facility_zip_code AS zip_code, facility_address AS address,
    facility_city AS city, main_site_id, operator_name
FROM raw_facilities
