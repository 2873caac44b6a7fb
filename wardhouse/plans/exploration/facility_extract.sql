SELECT * FROM raw_discharges WHERE facility_id = '1186'
