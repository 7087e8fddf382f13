WITH $published_points,
own AS MATERIALIZED (
    SELECT *, {'scenario': scenario, 'region': region, 'item': item, 'variable': variable,
        'unit': unit} AS series
    FROM points WHERE model IS NOT NULL
),
distances AS (
    SELECT a.scenario, a.model, b.model AS donor,
        avg(if(a.value = b.value, 0, abs(a.value - b.value) / (abs(a.value) + abs(b.value))))
            AS distance
    FROM own a JOIN own b ON a.series IS NOT DISTINCT FROM b.series AND a.year = b.year
    GROUP BY ALL
),
reporters AS (SELECT series, list(DISTINCT model) AS models FROM own GROUP BY series),
donors AS (
    SELECT c.model, r.series, first(d.donor ORDER BY round(d.distance, 12), d.donor) AS donor
    FROM (SELECT DISTINCT model, scenario, region FROM own) c
    JOIN reporters r ON c.scenario IS NOT DISTINCT FROM r.series.scenario
        AND c.region IS NOT DISTINCT FROM r.series.region
    JOIN distances d ON d.model = c.model AND d.scenario IS NOT DISTINCT FROM c.scenario
    WHERE len(r.models) >= 2 AND NOT list_contains(r.models, c.model)
        AND list_contains(r.models, d.donor)
    GROUP BY c.model, r.series
)
SELECT d.model, scenario, region, item, variable, unit, year, value, d.donor
FROM donors d JOIN own o ON o.model = d.donor AND o.series IS NOT DISTINCT FROM d.series
