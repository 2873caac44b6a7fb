WITH compared AS (
    SELECT edition_id, code, EXISTS (FROM apr_drg_code m WHERE m.code = e.code) AS known,
        bool_and(EXISTS (
            FROM apr_drg_code m
            WHERE m.code = e.code AND m.description IS NOT DISTINCT FROM e.description
                AND m.mdc_code IS NOT DISTINCT FROM e.mdc_code AND m.type IS NOT DISTINCT FROM e.type
        )) AS same
    FROM code_book_entry e
    WHERE code IS NOT NULL
    GROUP BY edition_id, code
)
SELECT edition_id, count(*) FILTER (same) AS same_codes, count(*) FILTER (known AND NOT same) AS changed_codes,
    count(*) FILTER (NOT known) AS added_codes,
    (SELECT count(DISTINCT code) FROM apr_drg_code) - count(*) FILTER (known) AS absent_codes
FROM (SELECT DISTINCT edition_id FROM sound_member WHERE edition_id IS NOT NULL)
LEFT JOIN compared USING (edition_id)
GROUP BY edition_id
