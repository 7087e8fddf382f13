-- raw -> trimmed: space, tab, CR and LF are stripped from the labels
trimmed AS (
    SELECT trim(COLUMNS(* EXCLUDE value), $ascii_space) AS '\0', value
    FROM raw
)
