WITH $scenario_means
SELECT var_id, var_unit, anyregion, item_ag, year, count(*) AS scenarios, min(value) AS min_value,
    quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.95) AS p95, max(value) AS max_value
FROM means GROUP BY ALL
