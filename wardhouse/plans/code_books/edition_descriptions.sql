SELECT edition_id, slot, value AS description
FROM json_cell
WHERE edition_id IS NOT NULL AND member = 'Long Description'
