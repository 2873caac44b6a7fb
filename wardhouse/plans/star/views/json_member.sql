-- The columns of every code book that is a JSON object: editions by edition_id, masters by file_name.
SELECT edition_id, issued_at, file_name, member.key AS member, member.value AS cells,
    member.key IS NULL OR CASE WHEN member.type = 'OBJECT' THEN
        len([k FOR k IN json_keys(member.value) IF NOT regexp_full_match(k, '0|[1-9][0-9]{0,17}')]) = 0
        AND NOT list_has_any(json_type(member.value, '$.*'), ['OBJECT', 'ARRAY', 'BOOLEAN'])
    ELSE false END AS sound
FROM (
    FROM (FROM code_book_editions UNION ALL BY NAME FROM drg_code_book)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
)
LEFT JOIN json_each(body) AS member ON true
