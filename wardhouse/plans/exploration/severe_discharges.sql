SELECT * FROM discharge WHERE apr_severity_of_illness_code = 4
