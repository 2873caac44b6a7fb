SELECT edition_id, member AS column_name FROM sound_member WHERE edition_id IS NOT NULL AND member IS NOT NULL
