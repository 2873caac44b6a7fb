SELECT facility_id,
    row_number() OVER (PARTITION BY facility_id ORDER BY total_costs DESC, batch_id, line_no)::INTEGER AS place,
    batch_id, line_no, apr_drg_code, days_of_stay, total_costs
FROM (SELECT DISTINCT * FROM keyed_discharge)
WHERE facility_id IS NOT NULL AND isfinite(total_costs)
QUALIFY place <= 3
