WITH cell AS (
    SELECT column_name, value, TRY_CAST(regexp_extract(value, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER)
        IS NOT NULL AS converts
    FROM raw_discharges
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (length_of_stay, discharge_year, apr_severity_of_illness_code))
    UNION ALL
    SELECT column_name, value,
        regexp_full_match(value, ' *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN) *') IS TRUE
    FROM (
        FROM raw_discharges UNPIVOT INCLUDE NULLS (value FOR column_name IN (total_charges, total_costs))
        UNION ALL BY NAME
        FROM raw_facilities UNPIVOT INCLUDE NULLS (value FOR column_name IN (facility_latitude, facility_longitude))
    )
), counted AS (
    SELECT *, value <> '' AND NOT converts AS lost, count(*) AS n FROM cell GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (nullif(value, '') IS NULL), 0)::BIGINT AS missing_count,
    coalesce(sum(n) FILTER (converts), 0)::BIGINT AS converted_count,
    coalesce(sum(n) FILTER (lost), 0)::BIGINT AS lost_count,
    first(value ORDER BY n DESC, value) FILTER (lost) AS top_lost_text
FROM unnest([
    'length_of_stay', 'discharge_year', 'apr_severity_of_illness_code', 'total_charges', 'total_costs',
    'facility_latitude', 'facility_longitude'
]) AS numeric_columns (column_name)
LEFT JOIN counted USING (column_name)
GROUP BY column_name
