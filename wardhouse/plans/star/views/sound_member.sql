-- The columns of the code books in which all columns are sound.
FROM json_member QUALIFY bool_and(sound) OVER (PARTITION BY edition_id, file_name)
