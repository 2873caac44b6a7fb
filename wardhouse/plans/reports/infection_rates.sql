WITH indicator AS (
    SELECT facility_id, report_year, indicator_name, max(infections_observed) FILTER (infections_observed >= 0) AS n
    FROM infection GROUP BY ALL
)
SELECT facility_id, report_year, sum(discharges)::BIGINT AS discharge_count, sum(n)::BIGINT AS infection_count,
    1000 * infection_count / nullif(discharge_count, 0) AS per_1000_discharges
FROM (
    SELECT facility_id, report_year, 0 AS discharges, n FROM indicator
    UNION ALL
    SELECT facility_id, discharge_year, 1, NULL FROM fact
)
WHERE facility_id IS NOT NULL AND report_year IS NOT NULL
GROUP BY facility_id, report_year
