SELECT DISTINCT facility_id, facility_name FROM raw_discharges
