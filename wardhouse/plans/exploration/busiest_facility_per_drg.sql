SELECT apr_drg_code, facility_id, count(*) AS discharge_count
FROM fact
WHERE apr_drg_code IS NOT NULL AND facility_id IS NOT NULL
GROUP BY apr_drg_code, facility_id
QUALIFY row_number() OVER (PARTITION BY apr_drg_code ORDER BY count(*) DESC, facility_id) = 1
