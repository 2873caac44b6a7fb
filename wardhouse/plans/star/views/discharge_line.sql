-- The typed discharges with their line key, export time and three further labels.
SELECT
    batch_id, line_no, exported_at,
    nullif(COLUMNS('^(facility_id|age_group|gender|race|apr_risk_of_mortality)$'), '') AS "\1",
    nullif(COLUMNS('^(type_of_admission|source_of_payment|apr_mdc_description)$'), '') AS "\1",
    TRY_CAST(regexp_extract(
        COLUMNS('^(length_of_stay|discharge_year|apr_severity_of_illness_code)$'),
        '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1
    ) AS INTEGER) AS "\1",
    TRY_CAST(regexp_extract(
        COLUMNS('^(total_charges|total_costs)$'),
        '^ *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN) *$', 1
    ) AS DOUBLE) AS "\1",
    repeat('0', 3 - length(apr_drg_code)) || nullif(apr_drg_code, '') AS apr_drg_code,
    repeat('0', 2 - length(apr_mdc_code)) || nullif(apr_mdc_code, '') AS apr_mdc_code
FROM raw_discharges
