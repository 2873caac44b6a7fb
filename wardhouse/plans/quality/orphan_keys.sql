SELECT 'facility_id' AS key_column, facility_id AS key_value, count(*) AS discharge_count,
    sum(charges)::DOUBLE AS total_charges
FROM fact ANTI JOIN medical_facility ON facility_id = id
GROUP BY facility_id
UNION ALL
SELECT 'apr_drg_code', d.apr_drg_code, count(*), sum(charges)::DOUBLE
FROM fact d ANTI JOIN apr_drg_code g ON d.apr_drg_code = g.code
GROUP BY d.apr_drg_code
