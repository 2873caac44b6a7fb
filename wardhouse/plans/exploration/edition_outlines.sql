WITH pair AS (
    SELECT edition_id, slot,
        concat(max(value) FILTER (member = 'DRG'), ':', max(value) FILTER (member = 'Type')) AS entry
    FROM json_cell WHERE member IN ('DRG', 'Type') GROUP BY edition_id, slot
), complete AS (
    SELECT edition_id FROM sound_member WHERE member IN ('DRG', 'Type') GROUP BY edition_id HAVING count(*) = 2
)
SELECT edition_id,
    CASE WHEN edition_id IN (FROM complete) THEN coalesce(string_agg(entry, ' ' ORDER BY slot), '') END AS outline
FROM code_book_editions LEFT JOIN pair USING (edition_id)
GROUP BY edition_id
