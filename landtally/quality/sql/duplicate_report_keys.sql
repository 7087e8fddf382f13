SELECT scenario, region, item, variable, year, unit, count(*) AS row_count,
    count(*) - count(value) AS null_values,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM ($report_standard)
GROUP BY ALL HAVING count(*) > 1
