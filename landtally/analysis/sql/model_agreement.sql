WITH $published_points,
moves AS (
    SELECT p.* EXCLUDE (model, value),
        if(abs(p.value - b.value) > 1e-6 * abs(b.value), sign(p.value - b.value), 0) AS direction
    FROM points p JOIN points b
        ON p.model = b.model AND p.year = b.year
        AND (p.region, p.item, p.variable, p.unit)
        IS NOT DISTINCT FROM (b.region, b.item, b.variable, b.unit)
    WHERE b.scenario = 'SSP2-REF-BASE' AND p.scenario IS DISTINCT FROM b.scenario
),
camps AS (
    SELECT * EXCLUDE direction, count(*) AS models, count(*) FILTER (direction > 0) AS higher,
        count(*) FILTER (direction < 0) AS lower, count(*) FILTER (direction = 0) AS same
    FROM moves GROUP BY ALL
)
SELECT *, greatest(higher, lower, same) / models AS agreement FROM camps WHERE models > 1
