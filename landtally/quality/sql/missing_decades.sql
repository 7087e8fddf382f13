WITH $published_points,
decadal AS (FROM points WHERE year IN $decades),
series AS (SELECT * EXCLUDE (year, value), list(year) AS present FROM decadal GROUP BY ALL),
expected AS (SELECT DISTINCT model, scenario, year FROM decadal)
SELECT s.* EXCLUDE present, year,
    CASE WHEN year < list_min(present) THEN 'before' WHEN year > list_max(present) THEN 'after'
        ELSE 'inside' END AS gap_kind
FROM series s JOIN expected e ON (s.model, s.scenario) IS NOT DISTINCT FROM (e.model, e.scenario)
WHERE NOT list_contains(present, year)
