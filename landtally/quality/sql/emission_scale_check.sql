WITH $run_means
SELECT m.allrun, m.var_id AS gas, count(*) AS pairs, median(e.value / m.value) AS median_factor,
    if(median_factor >= 1, 'Mt', 'kt') AS mass_unit
FROM means m JOIN means e
    ON e.var_id = 'E' || m.var_id
    AND (m.allrun, m.anyregion, m.item_ag, m.allscen1, m.allscen2, m.allscen3, m.year)
    IS NOT DISTINCT FROM
        (e.allrun, e.anyregion, e.item_ag, e.allscen1, e.allscen2, e.allscen3, e.year)
WHERE m.var_id IN ('CH4', 'N2O') AND m.var_unit = 'Mt ' || m.var_id || '/yr'
    AND e.var_unit = 'Mt CO2eq/yr' AND m.value > 0 AND e.value > 0
GROUP BY m.allrun, m.var_id
