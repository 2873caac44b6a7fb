SELECT apr_drg_code, apr_severity_of_illness_code, count(*) AS facility_count, min(price) AS lowest_price,
    median(price) AS median_price, max(price) AS highest_price, max(price) / min(price) AS spread
FROM (
    SELECT apr_drg_code, apr_severity_of_illness_code, facility_id, avg(charges) AS price
    FROM fact
    WHERE charges > 0 AND COLUMNS('^(facility_id|apr_drg_code|apr_severity_of_illness_code)$') IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
