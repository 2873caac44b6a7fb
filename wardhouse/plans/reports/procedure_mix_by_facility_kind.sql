SELECT facility_description, drg_type, count(*) AS discharge_count,
    count(*) / sum(count(*)) OVER (PARTITION BY facility_description) AS discharge_share,
    sum(costs)::DOUBLE AS total_costs
FROM fact
LEFT JOIN facility_label USING (facility_id)
LEFT JOIN (SELECT code, min(type) AS drg_type FROM apr_drg_code GROUP BY code) ON fact.apr_drg_code = code
GROUP BY facility_description, drg_type
