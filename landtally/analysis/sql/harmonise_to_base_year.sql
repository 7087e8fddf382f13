WITH $published_points,
starts AS (
    SELECT *, CASE WHEN year = 2020 AND model IS NOT NULL THEN value END AS start_value FROM points
),
scales AS (
    SELECT * EXCLUDE start_value,
        median(start_value) OVER (PARTITION BY scenario, region, item, variable, unit) / nullif(
            min(start_value) OVER (PARTITION BY model, scenario, region, item, variable, unit), 0
        ) AS scale
    FROM starts
)
SELECT * EXCLUDE scale,
    CASE WHEN scale IS NULL OR scale <= 0 OR year >= 2080 THEN 1
        WHEN year <= 2020 THEN scale
        ELSE scale + (1 - scale) * (year - 2020) / 60 END AS factor,
    value * factor AS harmonised
FROM scales
