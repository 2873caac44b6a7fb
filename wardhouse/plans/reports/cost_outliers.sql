WITH quartiles AS (
    SELECT apr_drg_code, apr_severity_of_illness_code,
        list(costs ORDER BY costs)[(count(*) + 3) // 4] AS q1,
        list(costs ORDER BY costs)[(3 * count(*) + 3) // 4] AS q3
    FROM fact WHERE costs IS NOT NULL GROUP BY apr_drg_code, apr_severity_of_illness_code
)
SELECT batch_id, line_no, facility_id, apr_drg_code, apr_severity_of_illness_code, total_costs,
    (q3 + 3 * (q3 - q1))::DOUBLE AS cost_limit
FROM fact JOIN quartiles USING (apr_drg_code, apr_severity_of_illness_code)
WHERE costs > q3 + 3 * (q3 - q1)
