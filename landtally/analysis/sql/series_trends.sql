WITH $published_points
SELECT model, scenario, region, item, variable, unit, count(*) AS points,
    if(min(value) = max(value), 0, regr_slope(value, year)) AS slope,
    if(min(value) = max(value), min(value), regr_intercept(value, year::DOUBLE - 2020))
        AS level_2020,
    CASE WHEN min(value) < max(value) THEN pow(corr(value, year), 2) END AS r_squared
FROM points GROUP BY ALL HAVING count(*) >= 3
