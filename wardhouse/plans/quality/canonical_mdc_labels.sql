SELECT code, first(label ORDER BY n DESC, label) FILTER (label IS NOT NULL) AS description,
    count(label) AS label_count, sum(n)::BIGINT AS discharge_count
FROM (SELECT apr_mdc_code AS code, apr_mdc_description AS label, count(*) AS n FROM fact GROUP BY ALL)
WHERE code IS NOT NULL
GROUP BY code
