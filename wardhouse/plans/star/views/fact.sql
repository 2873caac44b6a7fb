-- The typed lines, plus their finite amounts as exact decimals in "charges" and "costs".
SELECT
    * RENAME (length_of_stay AS days_of_stay),
    TRY_CAST(total_charges AS DECIMAL(18, 2))::DECIMAL(28, 2) AS charges,
    TRY_CAST(total_costs AS DECIMAL(18, 2))::DECIMAL(28, 2) AS costs
FROM discharge_line
