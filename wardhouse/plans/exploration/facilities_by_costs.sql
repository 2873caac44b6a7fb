SELECT facility_id, sum(costs)::DOUBLE AS total_costs
FROM fact
GROUP BY facility_id
ORDER BY sum(costs) DESC NULLS LAST, facility_id NULLS LAST
