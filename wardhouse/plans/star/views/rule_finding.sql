-- The report on the nine rules.
SELECT table_name, check_name, column_name, smallest::DOUBLE AS observed_min, largest::DOUBLE AS observed_max,
    coalesce(smallest >= low AND largest <= high, false) AS passed
FROM (
    SELECT 'apr_drg_code', 'row_count', '*', count(*), count(*), 334, 334 FROM apr_drg_code
    UNION ALL
    SELECT 'apr_drg_code', 'length', 'code', min(length(code)), max(length(code)), 3, 3 FROM apr_drg_code
    UNION ALL
    SELECT 'apr_drg_code', 'length', 'mdc_code', min(length(mdc_code)), max(length(mdc_code)), 2, 2
    FROM apr_drg_code
    UNION ALL
    SELECT 'apr_mdc_code', 'row_count', '*', count(*), count(*), 26, 26 FROM apr_mdc_code
    UNION ALL
    SELECT 'apr_mdc_code', 'length', 'code', min(length(code)), max(length(code)), 2, 2 FROM apr_mdc_code
    UNION ALL
    SELECT 'discharge', 'range', 'total_charges', min(total_charges), max(total_charges), 0, 15e6 FROM discharge
    UNION ALL
    SELECT 'discharge', 'range', 'total_costs', min(total_costs), max(total_costs), 0, 15e6 FROM discharge
    UNION ALL
    SELECT 'discharge', 'length', 'apr_drg_code', min(length(apr_drg_code)), max(length(apr_drg_code)), 3, 3
    FROM discharge
    UNION ALL
    SELECT 'discharge', 'length', 'apr_mdc_code', min(length(apr_mdc_code)), max(length(apr_mdc_code)), 2, 2
    FROM discharge
) AS rules (table_name, check_name, column_name, smallest, largest, low, high)
