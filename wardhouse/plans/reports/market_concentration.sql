SELECT zip_area, apr_mdc_code, sum(n)::BIGINT AS discharge_count, count(*) AS facility_count,
    sum(share * share) AS concentration, first(facility_id ORDER BY n DESC, facility_id) AS leader_id,
    max(share) AS leader_share
FROM (
    SELECT left(zip_code, 3) AS zip_area, apr_mdc_code, facility_id, count(*) AS n,
        n / sum(n) OVER (PARTITION BY zip_area, apr_mdc_code) AS share
    FROM fact JOIN facility_label USING (facility_id)
    WHERE zip_code IS NOT NULL AND apr_mdc_code IS NOT NULL
    GROUP BY zip_area, apr_mdc_code, facility_id
)
GROUP BY zip_area, apr_mdc_code
