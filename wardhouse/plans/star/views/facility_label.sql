-- One row per facility id, with the smallest of each of its labels.
SELECT id AS facility_id, min(name) AS facility_name, min(description) AS facility_description,
    min(zip_code) AS zip_code
FROM medical_facility
GROUP BY id
