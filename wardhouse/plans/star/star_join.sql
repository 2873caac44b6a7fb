SELECT d.*, f.name AS facility_name, f.description AS facility_description, f.zip_code,
    g.description AS drg_description, g.type AS drg_type, m.description AS mdc_description
FROM discharge d
JOIN medical_facility f ON d.facility_id = f.id
JOIN apr_drg_code g ON d.apr_drg_code = g.code
JOIN apr_mdc_code m ON d.apr_mdc_code = m.code
