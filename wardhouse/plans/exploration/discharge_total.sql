SELECT count(*) AS discharge_count FROM discharge
