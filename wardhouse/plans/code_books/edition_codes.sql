SELECT edition_id, slot, lpad(digits, (max(length(digits)) OVER (PARTITION BY edition_id))::INTEGER, '0') AS code
FROM (
    SELECT *, TRY_CAST(regexp_extract(value, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER)::VARCHAR AS digits
    FROM json_cell WHERE edition_id IS NOT NULL AND member = 'DRG'
)
