WITH $published_points,
shares AS (
    SELECT model, scenario, region, unit, item, year, value AS area, count(*) OVER place AS classes,
        CASE WHEN sum(value) OVER place > 0 THEN value / sum(value) OVER place END AS share
    FROM points WHERE variable = 'LAND' AND item IN ('CRP', 'ECP', 'GRS', 'FOR', 'ONV', 'NLD')
    WINDOW place AS (PARTITION BY model, scenario, region, unit, year)
)
SELECT *, first_value(share) OVER (PARTITION BY model, scenario, region, unit, item ORDER BY year)
    AS first_share
FROM shares
