SELECT total_charges AS raw_text, count(*) AS discharge_count,
    TRY_CAST(regexp_extract(
        raw_text, '^ *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN) *$', 1
    ) AS DOUBLE) AS total_charges
FROM raw_discharges
GROUP BY raw_text
