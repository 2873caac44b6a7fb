SELECT batch_id, line_no, facility_id, apr_drg_code, total_charges,
    CASE WHEN charges IS NOT NULL THEN rank() OVER (ORDER BY charges DESC NULLS LAST) END AS charge_rank
FROM fact
