SELECT length_of_stay AS raw_text, count(*) AS discharge_count,
    TRY_CAST(regexp_extract(raw_text, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS days_of_stay
FROM raw_discharges
GROUP BY raw_text
