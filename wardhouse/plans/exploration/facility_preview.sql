SELECT * FROM raw_discharges WHERE facility_id = '1186' ORDER BY batch_id, line_no LIMIT 50
