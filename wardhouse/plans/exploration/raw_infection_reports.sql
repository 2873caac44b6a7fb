SELECT * FROM raw_infections
