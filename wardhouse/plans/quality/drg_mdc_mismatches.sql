SELECT d.apr_drg_code, d.apr_mdc_code, list_min(listed) AS book_mdc_code, count(*) AS discharge_count,
    count(DISTINCT facility_id) AS facility_count
FROM fact d
JOIN (SELECT code, list(mdc_code) AS listed FROM apr_drg_code WHERE mdc_code IS NOT NULL GROUP BY code)
    ON d.apr_drg_code = code
WHERE d.apr_mdc_code IS NOT NULL AND NOT list_contains(listed, d.apr_mdc_code)
GROUP BY ALL
