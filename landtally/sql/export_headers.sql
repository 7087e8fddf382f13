-- export_lines -> records: the unquoted fields of each line, null if it is not valid CSV
records AS (
    SELECT *,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",\r\n]*))+') THEN [
            if(starts_with(field, ',"'), replace(field[3:-2], '""', '"'), field[2:])
            FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,]*)')
        ] END AS fields
    FROM export_lines
),
header_names AS (
    SELECT file_id,
        [CASE f WHEN 'ScenYear' THEN 'Year' WHEN 'value' THEN 'Value' ELSE f END FOR f IN fields]
            AS names,
        len([f FOR f IN fields[1:9] IF starts_with(f, 'uni_')]) = 9 AS anonymous,
        ['ALLRUN', 'VAR_ID', 'VAR_UNIT', 'ANYREGION', 'ITEM_AG',
            'ALLSCEN1', 'ALLSCEN2', 'ALLSCEN3', 'Year', 'Value'] AS known
    FROM records WHERE line_no = 1 AND line_text <> '' AND fields IS NOT NULL
),
headers AS (
    SELECT file_id, len(names)::INTEGER AS column_count,
        CASE WHEN anonymous THEN known ELSE names END AS bound,
        [wanted FOR wanted IN known[2:] IF NOT list_contains(names, wanted)] AS lacking,
        CASE WHEN anonymous THEN if(len(names) = 10, 'anonymous', 'wrong_width')
            WHEN list_has_all(names, known[2:]) THEN 'labelled'
            ELSE 'missing_columns' END AS layout
    FROM header_names
)
