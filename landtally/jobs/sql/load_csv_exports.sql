WITH $export_facts
SELECT * EXCLUDE (scenyear, value),
    CASE WHEN regexp_full_match(scenyear, $decimal_pattern)
        THEN try_cast(trunc(try_cast(scenyear AS DOUBLE)) AS INTEGER) END AS year,
    value
FROM exported
