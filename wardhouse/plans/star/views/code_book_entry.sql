-- The entries of the sound code books, with both codes read as integers and padded.
SELECT repeat('0', 3 - length(drg)) || drg AS code, long_description AS description,
    repeat('0', 2 - length(mdc)) || mdc AS mdc_code, drg_type AS type, edition_id, issued_at, file_name, row_index
FROM (
    SELECT * EXCLUDE (drg, mdc),
        TRY_CAST(regexp_extract(COLUMNS('^(drg|mdc)$'), '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER)::VARCHAR
            AS "\1"
    FROM code_book_row
)
