SELECT region, item, variable, year,
    count(*) FILTER (is_legacy) AS legacy_rows, count(*) FILTER (NOT is_legacy) AS standard_rows
FROM (
    SELECT true AS is_legacy, * FROM ($report_legacy)
    UNION ALL (
        WITH raw($raw_labels, value) AS (SELECT * EXCLUDE i2 FROM output_legacy),
        $standard_report
        SELECT false, * FROM reportable
    )
)
GROUP BY ALL HAVING legacy_rows <> standard_rows
