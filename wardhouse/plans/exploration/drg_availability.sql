SELECT apr_drg_code, count(DISTINCT facility_id) AS facility_count, sum(costs)::DOUBLE AS total_costs
FROM fact
GROUP BY apr_drg_code
