WITH matched AS (
    SELECT charges, 1 AS "none",
        (SELECT count(*) FROM medical_facility WHERE id = d.facility_id) AS facility,
        (SELECT count(*) FROM apr_drg_code WHERE code = d.apr_drg_code) AS drg,
        (SELECT count(*) FROM apr_mdc_code WHERE code = d.apr_mdc_code) AS mdc
    FROM fact d
), per_join AS (
    FROM (SELECT *, facility * drg * mdc AS "all" FROM matched)
    UNPIVOT (matches FOR joined_to IN ("none", facility, drg, mdc, "all"))
)
SELECT joined_to, count(*) FILTER (matches = 0) AS dropped_facts, count(*) FILTER (matches > 1) AS multiplied_facts,
    coalesce(sum(matches), 0)::BIGINT AS joined_rows,
    sum(charges * matches) FILTER (matches > 0)::DOUBLE AS joined_charges
FROM unnest(['none', 'facility', 'drg', 'mdc', 'all']) AS joins (joined_to)
LEFT JOIN per_join USING (joined_to)
GROUP BY joined_to
