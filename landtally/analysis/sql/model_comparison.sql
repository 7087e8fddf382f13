WITH $published_points
SELECT *, count(*) OVER same_result AS models, median(value) OVER same_result AS median_value,
    value / nullif(median_value, 0) AS ratio
FROM points WHERE model IS NOT NULL
WINDOW same_result AS (PARTITION BY scenario, region, item, variable, unit, year)
QUALIFY models > 1
