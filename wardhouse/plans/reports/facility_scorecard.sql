SELECT facility_id, discharge_year, facility_name, count(*) AS discharge_count,
    count(DISTINCT apr_drg_code) AS drg_count, avg(days_of_stay) AS mean_stay,
    sum(charges)::DOUBLE AS total_charges, sum(costs)::DOUBLE AS total_costs,
    sum(costs) FILTER (costs > 0 AND charges > 0)::DOUBLE / sum(charges) FILTER (costs > 0 AND charges > 0)
        AS cost_to_charge
FROM fact LEFT JOIN facility_label USING (facility_id)
WHERE facility_id IS NOT NULL
GROUP BY ALL
