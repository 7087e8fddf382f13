WITH RECURSIVE $published_points,
land AS (
    SELECT struct_pack(model, scenario, unit, year) AS matrix, region, item, value
    FROM points WHERE variable = 'LAND' AND value > 0
),
fit AS (
    SELECT 0 AS step, c.matrix, c.region, c.item, c.value AS area,
        w.value AS item_target, t.value AS region_target, c.value AS fitted
    FROM land c
    LEFT JOIN (FROM land WHERE region = 'WLD') w
        ON w.matrix IS NOT DISTINCT FROM c.matrix AND w.item = c.item
    LEFT JOIN (FROM land WHERE item = 'TOT') t
        ON t.matrix IS NOT DISTINCT FROM c.matrix AND t.region = c.region
    WHERE c.region <> 'WLD' AND c.item IN ('CRP', 'ECP', 'GRS', 'FOR', 'ONV', 'NLD')
    UNION ALL
    -- Even steps scale the items, and odd steps the regions.
    SELECT step + 1, matrix, region, item, area, item_target, region_target,
        fitted * coalesce(if(step % 2 = 0,
            item_target / sum(fitted) OVER (PARTITION BY matrix, item),
            region_target / sum(fitted) OVER (PARTITION BY matrix, region)), 1)
    FROM fit WHERE step < 40
)
SELECT matrix.*, region, item, area, fitted AS balanced_area FROM fit WHERE step = 40
