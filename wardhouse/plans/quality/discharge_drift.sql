WITH cells AS (
    SELECT discharge_year::BIGINT AS year, column_name, if(isfinite(value), value, NULL) AS number, NULL AS text
    FROM (
        SELECT discharge_year, COLUMNS('^(days_of_stay|apr_severity_of_illness_code|total_.*)$')::DOUBLE FROM discharge
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (days_of_stay, apr_severity_of_illness_code, total_charges, total_costs))
    UNION ALL
    SELECT discharge_year, column_name, NULL, value
    FROM discharge UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (facility_id, age_group, gender, race, apr_drg_code, apr_mdc_code, apr_risk_of_mortality)
    )
), sides AS (
    SELECT year + age AS year, column_name, number, text, age, number IS NULL AND text IS NULL AS missing
    FROM cells, (VALUES (0), (1)) AS ages(age)
    WHERE year IS NOT NULL
), gaps AS (
    SELECT year, column_name, text,
        later / nullif(sum(later) OVER whole, 0) - earlier / nullif(sum(earlier) OVER whole, 0) AS gap,
        sum(later) OVER so_far / nullif(sum(later) OVER whole, 0)
            - sum(earlier) OVER so_far / nullif(sum(earlier) OVER whole, 0) AS cumulative_gap
    FROM (
        SELECT year, column_name, number, text, sum(1 - age) AS later, sum(age) AS earlier
        FROM sides WHERE NOT missing GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY year, column_name), so_far AS (PARTITION BY year, column_name ORDER BY number)
)
SELECT year::INTEGER AS discharge_year, column_name, missing_share, earlier_missing_share, distance
FROM (
    SELECT year, column_name, avg(missing::INTEGER) FILTER (age = 0) AS missing_share,
        avg(missing::INTEGER) FILTER (age = 1) AS earlier_missing_share
    FROM sides GROUP BY ALL HAVING count(DISTINCT age) = 2
) LEFT JOIN (
    SELECT year, column_name, if(count(text) > 0, sum(abs(gap)) / 2, max(abs(cumulative_gap))) AS distance
    FROM gaps GROUP BY ALL
) USING (year, column_name)
