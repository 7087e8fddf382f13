WITH sides AS (
    SELECT true AS is_new, * FROM ($report_standard)
    UNION ALL SELECT false, * FROM published_reports
)
SELECT * EXCLUDE is_new,
    CASE WHEN NOT is_new THEN 'kept' WHEN bool_and(is_new) OVER same_key THEN 'inserted'
        ELSE 'updated' END AS origin
FROM sides
WINDOW same_key AS (PARTITION BY model, scenario, region, item, variable, year, unit)
QUALIFY is_new OR NOT bool_or(is_new) OVER same_key
