-- published_reports -> points: one finite value per series and year
points AS (
    SELECT model, scenario, region, item, variable, unit, year,
        if(min(value) = max(value), min(value), avg(value)) AS value
    FROM published_reports WHERE isfinite(value) AND year IS NOT NULL GROUP BY ALL
)
