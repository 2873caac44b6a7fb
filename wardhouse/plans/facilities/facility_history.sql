SELECT change_id, id, name, description, latitude, longitude, zip_code, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to,
    valid_to IS NULL AS is_current
FROM facility_change
QUALIFY NOT deleted
