-- raw -> trimmed: all Unicode white space is stripped from the labels
trimmed AS (
    SELECT regexp_replace(COLUMNS(* EXCLUDE value), $unicode_padding, '', 'g') AS '\0', value
    FROM raw
)
