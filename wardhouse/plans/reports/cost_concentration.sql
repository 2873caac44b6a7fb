SELECT discharge_year, n AS discharge_count,
    sum(costs) FILTER (i > n - (n + 99) // 100)::DOUBLE / sum(costs) AS top_1_share,
    sum(costs) FILTER (i > n - (n + 9) // 10)::DOUBLE / sum(costs) AS top_10_share,
    sum((2 * i - n - 1) * costs)::DOUBLE / (n * sum(costs)) AS gini
FROM (
    SELECT discharge_year, costs, row_number() OVER (PARTITION BY discharge_year ORDER BY costs) AS i,
        count(*) OVER (PARTITION BY discharge_year) AS n
    FROM fact WHERE discharge_year IS NOT NULL AND costs > 0
)
GROUP BY discharge_year, n
