SELECT batch_id, line_no, facility_id, apr_drg_code, total_charges
FROM fact
WHERE isfinite(total_charges)
ORDER BY total_charges DESC, batch_id, line_no
LIMIT 10
