SELECT min(f.name) AS facility_name, d.apr_drg_code, min(g.description) AS drg_description,
    count(*) AS discharge_count
FROM discharge d
JOIN medical_facility f ON d.facility_id = f.id
JOIN apr_drg_code g ON d.apr_drg_code = g.code
JOIN apr_mdc_code m ON d.apr_mdc_code = m.code
GROUP BY d.facility_id, d.apr_drg_code
QUALIFY row_number() OVER (PARTITION BY d.facility_id ORDER BY count(*) DESC, d.apr_drg_code) = 1
ORDER BY facility_name DESC NULLS LAST
