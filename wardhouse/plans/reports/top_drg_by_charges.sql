SELECT d.apr_drg_code, min(g.description) AS drg_description, min(m.description) AS mdc_description,
    sum(charges)::DOUBLE AS total_drg_charges
FROM fact d
JOIN apr_drg_code g ON d.apr_drg_code = g.code
JOIN apr_mdc_code m ON d.apr_mdc_code = m.code
GROUP BY d.apr_drg_code
ORDER BY sum(charges) DESC NULLS LAST, d.apr_drg_code
LIMIT 1
