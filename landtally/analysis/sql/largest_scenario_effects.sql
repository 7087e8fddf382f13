WITH $published_points,
regional AS (FROM points WHERE year = 2050 AND region IS DISTINCT FROM 'WLD')
SELECT p.model, p.scenario, p.variable, p.unit,
    (row_number() OVER (
        PARTITION BY p.model, p.scenario, p.variable, p.unit
        ORDER BY abs(p.value - b.value) DESC, p.region NULLS FIRST, p.item NULLS FIRST
    ))::INTEGER AS place,
    p.region, p.item, p.value, b.value AS base_value
FROM regional p JOIN regional b
    ON (p.model, p.region, p.item, p.variable, p.unit)
    IS NOT DISTINCT FROM (b.model, b.region, b.item, b.variable, b.unit)
WHERE b.scenario = 'SSP2-REF-BASE' AND abs(p.value - b.value) > 1e-6 * abs(b.value)
QUALIFY place <= 5
