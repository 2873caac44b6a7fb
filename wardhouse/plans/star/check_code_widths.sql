SELECT * FROM rule_finding WHERE check_name = 'length'
