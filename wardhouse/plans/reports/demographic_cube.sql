SELECT grouping(age_group, gender, race)::INTEGER AS rolled_up, age_group, gender, race,
    count(*) AS discharge_count, avg(days_of_stay) AS mean_stay,
    sum(charges)::DOUBLE AS total_charges, sum(costs)::DOUBLE AS total_costs
FROM fact
GROUP BY CUBE (age_group, gender, race)
HAVING count(*) > 0
