WITH $comprehensive_template,
available AS (SELECT DISTINCT scenario FROM template),
tallies AS (
    SELECT p.preset, count(DISTINCT code) AS requested, count(DISTINCT scenario) AS present
    FROM (VALUES ('comprehensive'), ('baseline'), ('soc')) p(preset)
    LEFT JOIN report_filters f ON f.preset = p.preset AND list_name = 'keep_scenario'
    LEFT JOIN available ON scenario = code
    GROUP BY ALL
)
SELECT preset, requested, if(requested = 0, (SELECT count(*) FROM available), present) AS scenarios,
    requested - present AS absent
FROM tallies
