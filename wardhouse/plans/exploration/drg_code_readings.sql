SELECT apr_drg_code AS raw_text, count(*) AS discharge_count,
    repeat('0', 3 - length(raw_text)) || nullif(raw_text, '') AS apr_drg_code
FROM raw_discharges
GROUP BY raw_text
