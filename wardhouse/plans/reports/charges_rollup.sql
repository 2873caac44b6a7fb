SELECT grain, apr_mdc_code, apr_drg_code, discharge_count, total::DOUBLE AS total_charges,
    CASE WHEN total IS NOT NULL THEN rank() OVER (PARTITION BY grain ORDER BY total DESC) END AS charge_rank
FROM (
    SELECT 'drg' AS grain, apr_mdc_code, apr_drg_code, count(*) AS discharge_count, sum(charges) AS total
    FROM fact GROUP BY ALL
    UNION ALL
    SELECT 'mdc', apr_mdc_code, NULL, count(*), sum(charges) FROM fact GROUP BY apr_mdc_code
    UNION ALL
    SELECT 'all', NULL, NULL, count(*), sum(charges) FROM fact HAVING count(*) > 0
)
