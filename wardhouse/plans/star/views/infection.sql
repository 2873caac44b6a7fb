-- The typed infection reports.
SELECT
    nullif(COLUMNS('^(facility_id|hospital_name|indicator_name)$'), '') AS "\1",
    TRY_CAST(regexp_extract(
        COLUMNS('^(report_year|infections_observed|cases_at_risk)$'), '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1
    ) AS INTEGER) AS "\1"
FROM raw_infections
