SELECT discharge_year, zip_code, total::DOUBLE AS total_costs, row_number() OVER ranked AS cost_rank,
    total::DOUBLE / sum(total) OVER (PARTITION BY discharge_year) AS cost_share,
    (sum(total) OVER ranked)::DOUBLE / sum(total) OVER (PARTITION BY discharge_year) AS running_share
FROM (
    SELECT discharge_year, zip_code, sum(costs) AS total
    FROM fact JOIN facility_label USING (facility_id)
    WHERE zip_code IS NOT NULL AND discharge_year IS NOT NULL AND costs > 0
    GROUP BY ALL
)
WINDOW ranked AS (PARTITION BY discharge_year ORDER BY total DESC, zip_code)
