-- Every value of every sound code book, with its index and its place within its column.
SELECT edition_id, issued_at, file_name, member, row_index, value,
    (row_number() OVER (PARTITION BY edition_id, file_name, member ORDER BY row_index) - 1)::INTEGER AS slot
FROM (
    SELECT *, unnest(json_keys(cells))::BIGINT AS row_index, unnest(cells ->> '$.*') AS value FROM sound_member
)
