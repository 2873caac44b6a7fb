SELECT * FROM rule_finding WHERE table_name <> 'discharge'
