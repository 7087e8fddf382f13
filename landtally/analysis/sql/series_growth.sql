WITH $published_points,
neighboured AS (
    SELECT *, min(value) FILTER (year = 2020) OVER series AS base_value,
        lag(year) OVER (series ORDER BY year) AS previous_year,
        lag(value) OVER (series ORDER BY year) AS previous_value
    FROM points
    WINDOW series AS (PARTITION BY model, scenario, region, item, variable, unit)
)
SELECT model, scenario, region, item, variable, unit, year, value,
    100 * value / nullif(base_value, 0) AS index_2020, previous_year,
    CASE WHEN value > 0 AND previous_value > 0
        THEN pow(value / previous_value, 1 / (year::DOUBLE - previous_year)) END AS growth_factor
FROM neighboured
