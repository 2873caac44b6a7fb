SELECT min(days_of_stay) AS min_days_of_stay, max(days_of_stay) AS max_days_of_stay,
    min(discharge_year) AS min_discharge_year, max(discharge_year) AS max_discharge_year,
    min(total_charges) AS min_total_charges, max(total_charges) AS max_total_charges,
    min(total_costs) AS min_total_costs, max(total_costs) AS max_total_costs
FROM discharge
