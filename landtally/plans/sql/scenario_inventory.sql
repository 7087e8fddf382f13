WITH $legacy_report
SELECT scenario, rule_rows, coalesce(report_rows, 0) AS report_rows
FROM (SELECT scenario, count(*) AS rule_rows FROM template GROUP BY ALL)
LEFT JOIN (SELECT scenario, count(*) AS report_rows FROM reportable GROUP BY ALL) USING (scenario)
