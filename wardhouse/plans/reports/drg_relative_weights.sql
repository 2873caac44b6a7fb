WITH RECURSIVE used AS (
    SELECT facility_id, apr_drg_code, charges / avg(charges) OVER (PARTITION BY facility_id) AS relative_charge
    FROM fact
    WHERE facility_id IS NOT NULL AND apr_drg_code IS NOT NULL AND charges > 0
), weights AS (
    SELECT 0 AS step, apr_drg_code, count(*) AS discharge_count, 1::DOUBLE AS relative_weight FROM used GROUP BY ALL
    UNION ALL
    SELECT step + 1, apr_drg_code, count(*),
        avg(relative_charge * mix) / (sum(sum(relative_charge * mix)) OVER () / sum(count(*)) OVER ())
    FROM used
    JOIN (
        SELECT step, facility_id, avg(relative_weight) AS mix
        FROM used JOIN weights USING (apr_drg_code)
        WHERE step < 10
        GROUP BY step, facility_id
    ) USING (facility_id)
    GROUP BY step, apr_drg_code
)
SELECT * EXCLUDE (step) FROM weights WHERE step = 10
