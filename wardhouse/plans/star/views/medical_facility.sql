-- The facility dimension.
SELECT id, name, description, latitude, longitude, zip_code FROM facility_record WHERE change_id IS NULL
