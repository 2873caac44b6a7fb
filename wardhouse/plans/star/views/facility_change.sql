-- Each change that names a facility, once.
SELECT DISTINCT * FROM facility_record WHERE change_id IS NOT NULL AND id IS NOT NULL
