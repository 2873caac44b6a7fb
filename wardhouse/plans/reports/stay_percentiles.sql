SELECT apr_drg_code, apr_severity_of_illness_code, n AS stay_count, discharges - n AS unknown_count,
    stays[(50 * n + 99) // 100] AS median_stay,
    stays[(90 * n + 99) // 100] AS p90_stay,
    stays[(99 * n + 99) // 100] AS p99_stay
FROM (
    SELECT apr_drg_code, apr_severity_of_illness_code, count(*) AS discharges,
        count(*) FILTER (days_of_stay >= 0) AS n,
        list(days_of_stay ORDER BY days_of_stay) FILTER (days_of_stay >= 0) AS stays
    FROM fact GROUP BY ALL
)
