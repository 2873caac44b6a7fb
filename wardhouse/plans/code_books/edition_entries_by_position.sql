SELECT edition_id, slot,
    max(value) FILTER (member = 'DRG') AS drg,
    max(value) FILTER (member = 'Long Description') AS long_description,
    max(value) FILTER (member = 'MDC') AS mdc,
    max(value) FILTER (member = 'Type') AS drg_type
FROM json_cell
WHERE member IN ('DRG', 'Long Description', 'MDC', 'Type') AND edition_id IN (
    SELECT edition_id FROM sound_member
    GROUP BY edition_id
    HAVING list_has_all(list(member), ['DRG', 'Long Description', 'MDC', 'Type'])
)
GROUP BY edition_id, slot
