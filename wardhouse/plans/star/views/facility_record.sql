-- The typed rows of the register and of the change feed; only the latter have a change_id.
SELECT
    nullif(facility_id, '') AS id,
    nullif(facility_name, '') AS name,
    nullif(description, '') AS description,
    TRY_CAST(regexp_extract(
        COLUMNS('^facility_(latitude|longitude)$'),
        '^ *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN) *$', 1
    ) AS DOUBLE) AS "\1",
    nullif(facility_zip_code, '') AS zip_code,
    change_id, changed_at, change_kind = 'delete' AS deleted
FROM (FROM raw_facilities UNION ALL BY NAME FROM facility_changes)
