SELECT *, NULL::BIGINT AS change_id FROM medical_facility ANTI JOIN facility_change USING (id)
UNION ALL
SELECT * EXCLUDE (changed_at, deleted)
FROM facility_change
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT deleted
