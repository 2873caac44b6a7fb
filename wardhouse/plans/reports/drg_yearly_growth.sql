WITH yearly AS (
    SELECT apr_drg_code, discharge_year, count(*) AS discharge_count, avg(costs) FILTER (costs > 0) AS mean_costs
    FROM fact
    WHERE apr_drg_code IS NOT NULL AND discharge_year IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, y.discharge_count / p.discharge_count AS volume_ratio, y.mean_costs / p.mean_costs AS cost_ratio
FROM yearly y
LEFT JOIN yearly p ON p.apr_drg_code = y.apr_drg_code AND p.discharge_year = y.discharge_year::BIGINT - 1
