SELECT *,
    (TRY_CAST(total_charges AS DECIMAL(18, 2)) - TRY_CAST(total_costs AS DECIMAL(18, 2)))::DOUBLE AS margin,
    CASE WHEN days_of_stay > 0 AND isfinite(total_costs) THEN total_costs / days_of_stay END AS costs_per_day
FROM discharge
