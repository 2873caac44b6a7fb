SELECT facility_id, count(*) AS discharge_count, avg(weight) AS case_mix_index, avg(costs) AS mean_costs,
    avg(costs) / avg(weight) AS adjusted_costs
FROM (
    SELECT facility_id, costs,
        avg(costs) OVER (PARTITION BY apr_drg_code, apr_severity_of_illness_code) / avg(costs) OVER () AS weight
    FROM fact
    WHERE costs > 0 AND COLUMNS('^(facility_id|apr_drg_code|apr_severity_of_illness_code)$') IS NOT NULL
)
GROUP BY facility_id
