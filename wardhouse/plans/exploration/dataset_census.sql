WITH counted AS (
    SELECT 'facilities' AS dataset, count(*) AS row_count FROM raw_facilities
    UNION ALL SELECT 'discharges', count(*) FROM raw_discharges
    UNION ALL SELECT 'infections', count(*) FROM raw_infections
    UNION ALL SELECT 'drg_codes', count(DISTINCT (file_name, row_index)) FROM json_cell WHERE edition_id IS NULL
)
FROM counted UNION ALL SELECT 'total', sum(row_count)::BIGINT FROM counted
