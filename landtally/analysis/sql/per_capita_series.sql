WITH $run_means,
people AS (FROM means WHERE var_id = 'POPT' AND var_unit = 'Mln pers' AND item_ag = 'TOT')
SELECT m.*, p.value AS population,
    CASE WHEN p.value > 0 THEN m.value / p.value END AS per_million_people
FROM means m LEFT JOIN people p
    ON (m.allrun, m.anyregion, m.allscen1, m.allscen2, m.allscen3, m.year)
    IS NOT DISTINCT FROM (p.allrun, p.anyregion, p.allscen1, p.allscen2, p.allscen3, p.year)
WHERE m.var_id IN ('food', 'CONS', 'GDPT', 'WATR', 'EMIS')
