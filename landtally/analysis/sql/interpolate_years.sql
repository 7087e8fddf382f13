WITH $published_points,
neighbours AS (
    SELECT model, scenario, region, item, variable, unit, grid_year,
        max(year) FILTER (year <= grid_year)::DOUBLE AS year_before,
        arg_max(value, year) FILTER (year <= grid_year) AS value_before,
        min(year) FILTER (year >= grid_year) AS year_after,
        arg_min(value, year) FILTER (year >= grid_year) AS value_after
    FROM (SELECT *, unnest(range(2000, 2101, 5))::INTEGER AS grid_year FROM points)
    GROUP BY ALL
)
SELECT model, scenario, region, item, variable, unit, grid_year AS year,
    if(year_before = year_after, value_before, value_before
        + (value_after - value_before) * (grid_year - year_before) / (year_after - year_before)
    ) AS value,
    year_before <> year_after AS interpolated
FROM neighbours WHERE year_before IS NOT NULL AND year_after IS NOT NULL
