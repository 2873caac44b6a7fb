SELECT facility_id, count(*) AS discharge_count, sum(days_of_stay)::BIGINT AS observed_days,
    sum(expected) AS expected_days, observed_days / nullif(expected_days, 0) AS stay_ratio
FROM (
    SELECT facility_id, days_of_stay,
        avg(days_of_stay) OVER (
            PARTITION BY apr_drg_code, apr_severity_of_illness_code, age_group ORDER BY facility_id
            RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
        ) AS expected
    FROM fact
    WHERE facility_id IS NOT NULL AND apr_drg_code IS NOT NULL AND days_of_stay >= 0
)
WHERE expected IS NOT NULL
GROUP BY facility_id
