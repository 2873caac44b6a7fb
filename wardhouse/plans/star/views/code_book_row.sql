-- The sound code books as rows of text, aligned by index.
SELECT edition_id, issued_at, file_name, row_index,
    max(value) FILTER (member = 'DRG') AS drg,
    max(value) FILTER (member = 'Long Description') AS long_description,
    max(value) FILTER (member = 'MDC') AS mdc,
    max(value) FILTER (member = 'Type') AS drg_type
FROM json_cell
WHERE member IN ('DRG', 'Long Description', 'MDC', 'Type')
GROUP BY ALL
