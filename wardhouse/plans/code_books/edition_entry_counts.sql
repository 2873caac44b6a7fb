SELECT e.edition_id, count(m.edition_id) > 0 AS sound,
    max(len(json_keys(cells))) FILTER (member = 'DRG') AS drg_entries,
    max(len(json_keys(cells))) FILTER (member = 'Long Description') AS description_entries,
    max(len(json_keys(cells))) FILTER (member = 'MDC') AS mdc_entries,
    max(len(json_keys(cells))) FILTER (member = 'Type') AS type_entries
FROM code_book_editions e LEFT JOIN sound_member m ON e.edition_id = m.edition_id
GROUP BY e.edition_id
