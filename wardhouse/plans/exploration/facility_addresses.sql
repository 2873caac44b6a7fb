SELECT facility_id, facility_name, facility_address, facility_zip_code, facility_city FROM raw_facilities
