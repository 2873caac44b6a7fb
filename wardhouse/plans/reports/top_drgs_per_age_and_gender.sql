SELECT age_group, gender,
    row_number() OVER (PARTITION BY age_group, gender ORDER BY n DESC, d.apr_drg_code)::INTEGER AS place,
    d.apr_drg_code,
    (SELECT min(description) FROM apr_drg_code WHERE code = d.apr_drg_code) AS drg_description,
    n AS discharge_count,
    n / sum(n) OVER (PARTITION BY age_group, gender) AS discharge_share
FROM (SELECT age_group, gender, apr_drg_code, count(*) AS n FROM fact WHERE apr_drg_code IS NOT NULL GROUP BY ALL) d
QUALIFY place <= 3
