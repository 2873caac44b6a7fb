SELECT apr_mdc_code, min(apr_mdc_description) AS mdc_description, count(*) AS discharge_count FROM fact GROUP BY ALL
