SELECT d.*, f.name AS facility_name, f.description AS facility_description, f.zip_code
FROM discharge d JOIN medical_facility f ON d.facility_id = f.id
