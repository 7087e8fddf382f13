WITH raw AS (FROM output_ag),
named AS (
    (WITH $ascii_trimmed
    SELECT 'joined' AS style, allscen1, allscen2, allscen3, $joined_name AS scenario FROM trimmed)
    UNION ALL
    (WITH $unicode_trimmed
    SELECT 'variant', allscen1, allscen2, allscen3, coalesce(allscen3, 'NA') FROM trimmed)
)
SELECT *, count(*) OVER (PARTITION BY style, scenario) AS triples, count(*) AS fact_rows
FROM named GROUP BY style, allscen1, allscen2, allscen3, scenario
QUALIFY triples > 1
