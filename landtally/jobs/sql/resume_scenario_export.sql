WITH $legacy_report
SELECT scenario, count(*) AS row_count,
    coalesce(sum(abs(value)) FILTER (isfinite(value)), 0) AS magnitude
FROM reportable GROUP BY scenario
