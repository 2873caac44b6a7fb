SELECT length(apr_drg_code)::INTEGER AS drg_width, length(apr_mdc_code)::INTEGER AS mdc_width,
    count(*) AS discharge_count
FROM discharge
GROUP BY ALL
