WITH $export_headers
SELECT file_id, coalesce(layout, 'no_header') AS layout,
    CASE WHEN layout = 'missing_columns' THEN array_to_string(lacking, ',') END AS missing,
    column_count, data_lines
FROM (SELECT file_id, count(*) FILTER (line_no > 1) AS data_lines FROM export_lines GROUP BY ALL)
LEFT JOIN headers USING (file_id)
