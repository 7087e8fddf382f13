WITH sides AS (
    SELECT true AS is_new, * FROM ($report_standard)
    UNION ALL SELECT false, * FROM published_reports
),
marked AS (
    SELECT *, is_new = bool_or(is_new) OVER (PARTITION BY model, scenario) AS stays FROM sides
)
SELECT model, scenario,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'replaced' ELSE 'kept' END
        AS action,
    count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (stays) AS rows_after,
    coalesce(sum(abs(value)) FILTER (stays AND isfinite(value)), 0) AS magnitude
FROM marked GROUP BY ALL
