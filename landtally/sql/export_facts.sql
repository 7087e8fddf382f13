$export_headers,
judged AS (
    SELECT file_id, line_no, bound,
        CASE WHEN layout IS NULL OR layout NOT IN ('anonymous', 'labelled') THEN 'bad_header'
            WHEN line_text = '' THEN 'blank'
            WHEN len(fields) = column_count THEN 'ok'
            ELSE 'malformed' END AS status,
        CASE WHEN status = 'ok' THEN [nullif(f, '') FOR f IN fields] END AS cells
    FROM records LEFT JOIN headers USING (file_id) WHERE line_no > 1
),
-- judged -> exported: every data line, with its raw fact if it is ok
exported AS (
    SELECT file_id, line_no, status,
        cells[list_position(bound, 'ALLRUN')] AS allrun,
        cells[list_position(bound, 'VAR_ID')] AS var_id,
        cells[list_position(bound, 'VAR_UNIT')] AS var_unit,
        cells[list_position(bound, 'ANYREGION')] AS anyregion,
        cells[list_position(bound, 'ITEM_AG')] AS item_ag,
        cells[list_position(bound, 'ALLSCEN1')] AS allscen1,
        cells[list_position(bound, 'ALLSCEN2')] AS allscen2,
        cells[list_position(bound, 'ALLSCEN3')] AS allscen3,
        trim(cells[list_position(bound, 'Year')], $ascii_space) AS scenyear,
        try_cast(regexp_extract(trim(cells[list_position(bound, 'Value')], $ascii_space),
            '^(' || $decimal_pattern || '|Inf|-Inf|NaN)\z') AS DOUBLE) AS value
    FROM judged
)
