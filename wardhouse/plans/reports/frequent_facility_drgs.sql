SELECT facility_id, apr_drg_code, count(*) AS estimated_count
FROM fact
WHERE facility_id IS NOT NULL AND apr_drg_code IS NOT NULL
GROUP BY facility_id, apr_drg_code
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
