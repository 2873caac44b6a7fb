SELECT discharge_year, type_of_admission, count(*) AS discharge_count FROM fact GROUP BY ALL
