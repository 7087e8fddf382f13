WITH fresh AS (FROM ($report_standard) WHERE isfinite(value)),
published AS (FROM published_reports WHERE model = 'LANDMODEL' AND isfinite(value)),
paired AS (
    SELECT scenario, region, item, variable, year, unit,
        avg(value) FILTER (NOT is_new) AS old_value, avg(value) FILTER (is_new) AS new_value
    FROM (SELECT true AS is_new, * FROM fresh UNION ALL SELECT false, * FROM published)
    WHERE scenario IN (SELECT scenario FROM fresh INTERSECT SELECT scenario FROM published)
    GROUP BY ALL
)
SELECT *, CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
    WHEN abs(new_value - old_value) > 0.01 * abs(old_value) THEN 'changed' END AS status
FROM paired WHERE status IS NOT NULL
