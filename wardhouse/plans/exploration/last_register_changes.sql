SELECT id, count(*) OVER (PARTITION BY id) AS change_count, changed_at, change_id, deleted
FROM facility_change
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
