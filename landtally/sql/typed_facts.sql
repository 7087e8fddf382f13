-- trimmed -> facts
facts AS (
    SELECT * EXCLUDE scenyear REPLACE (if(anyregion = 'World', 'WLD', anyregion) AS anyregion),
        CASE WHEN regexp_full_match(scenyear, $decimal_pattern)
            THEN try_cast(trunc(try_cast(scenyear AS DOUBLE)) AS INTEGER) END AS year
    FROM trimmed
)
