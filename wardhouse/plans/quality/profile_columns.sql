WITH cell AS (
    SELECT 'raw_discharges' AS table_name, column_name, value
    FROM raw_discharges
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_id, line_no, exported_at))))
    UNION ALL
    SELECT 'raw_facilities', * FROM raw_facilities UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_infections', * FROM raw_infections UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT table_name, column_name, nullif(value, '') AS filled, count(*) AS n FROM cell GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, NULL, 0
    FROM information_schema.columns
    WHERE table_name IN ('raw_discharges', 'raw_facilities', 'raw_infections') AND data_type = 'VARCHAR'
)
SELECT table_name, column_name, coalesce(sum(n) FILTER (filled IS NULL), 0)::BIGINT AS missing_count,
    count(filled) AS distinct_count,
    min(length(filled))::INTEGER AS min_length, max(length(filled))::INTEGER AS max_length,
    first(filled ORDER BY n DESC, filled) FILTER (filled IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (filled IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY table_name, column_name
