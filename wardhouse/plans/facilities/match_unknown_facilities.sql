-- DuckDB counts edits in bytes, so each pair's non-ASCII letters are first mapped to capitals,
-- which lower-cased names do not contain.
WITH unregistered AS (
    SELECT facility_id, facility_name, count(*) AS discharge_count, lower(trim(facility_name, ' ')) AS sent
    FROM raw_discharges ANTI JOIN raw_facilities USING (facility_id)
    WHERE facility_id <> '' AND facility_name <> ''
    GROUP BY facility_id, facility_name
), pair AS (
    SELECT sent, id, lower(trim(name, ' ')) AS listed,
        coalesce(array_to_string(list_distinct(regexp_extract_all(sent || listed, '[^\x00-\x7f]')), ''), '') AS wide
    FROM (SELECT DISTINCT sent FROM unregistered), medical_facility
    WHERE id IS NOT NULL AND abs(length(sent) - length(trim(name, ' '))) <= 2
), closest AS (
    SELECT sent, id AS matched_id, levenshtein(
        translate(sent, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), translate(listed, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    )::INTEGER AS edit_distance
    FROM pair
    WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY sent ORDER BY edit_distance, id) = 1
)
SELECT * EXCLUDE (sent) FROM unregistered LEFT JOIN closest USING (sent)
