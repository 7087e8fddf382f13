WITH $scenario_means,
base AS (FROM means WHERE allscen1 = 'SSP2' AND allscen2 = 'REF' AND allscen3 = 'BASE')
SELECT m.*, b.value AS base_value, m.value / nullif(b.value, 0) AS ratio
FROM means m LEFT JOIN base b
    ON (m.var_id, m.var_unit, m.anyregion, m.item_ag, m.year)
    IS NOT DISTINCT FROM (b.var_id, b.var_unit, b.anyregion, b.item_ag, b.year)
WHERE [m.allscen1, m.allscen2, m.allscen3] IS DISTINCT FROM ['SSP2', 'REF', 'BASE']
