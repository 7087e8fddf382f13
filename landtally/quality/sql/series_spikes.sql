WITH $run_means,
neighboured AS (
    SELECT *, lag(value) OVER series AS previous_value, lead(value) OVER series AS next_value
    FROM means WHERE year IS NOT NULL
    WINDOW series AS (
        PARTITION BY allrun, var_id, var_unit, anyregion, item_ag, allscen1, allscen2, allscen3
        ORDER BY year)
)
SELECT *, CASE
    WHEN abs(value) > 10 * abs(previous_value) AND abs(value) > 10 * abs(next_value) THEN 'spike'
    WHEN abs(value) < abs(previous_value) / 10 AND abs(value) < abs(next_value) / 10 THEN 'dip'
    END AS kind
FROM neighboured WHERE kind IS NOT NULL
