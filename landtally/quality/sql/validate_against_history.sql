WITH $published_points,
beside_history AS (
    SELECT p.*, median(h.value) AS observation
    FROM points p LEFT JOIN (FROM observed_history WHERE isfinite(value)) h
        ON (p.region, p.item, p.variable, p.unit)
        IS NOT DISTINCT FROM (h.region, h.item, h.variable, h.unit)
        AND h.year::BIGINT BETWEEN p.year::BIGINT - 2 AND p.year::BIGINT + 2
    GROUP BY ALL
)
SELECT model, scenario, variable, unit, count(*) AS points, count(observation) AS compared,
    count(*) FILTER (abs(value - observation) > 0.2000001 * abs(observation)) AS misses,
    median(value / nullif(observation, 0)) AS median_ratio
FROM beside_history GROUP BY ALL
