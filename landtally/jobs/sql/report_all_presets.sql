SELECT preset, scenario, model, count(*) AS report_rows,
    coalesce(sum(abs(value)) FILTER (isfinite(value)), 0) AS magnitude
FROM (
    SELECT 'standard' AS preset, * FROM ($report_standard)
    UNION ALL SELECT 'comprehensive', * FROM ($report_comprehensive)
    UNION ALL SELECT 'baseline', * FROM ($report_baseline)
    UNION ALL SELECT 'soc', * FROM ($report_soil_carbon)
)
GROUP BY ALL
