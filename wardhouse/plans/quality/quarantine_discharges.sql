SELECT batch_id, line_no, total_charges, total_costs, apr_drg_code, apr_mdc_code,
    concat_ws(',',
        CASE WHEN total_charges NOT BETWEEN 0 AND 15e6 THEN 'total_charges' END,
        CASE WHEN total_costs NOT BETWEEN 0 AND 15e6 THEN 'total_costs' END,
        CASE WHEN length(apr_drg_code) <> 3 THEN 'apr_drg_code' END,
        CASE WHEN length(apr_mdc_code) <> 2 THEN 'apr_mdc_code' END
    ) AS failed_columns
FROM fact
WHERE failed_columns <> ''
