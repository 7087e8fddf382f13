WITH $run_means
SELECT w.allrun, w.var_id, w.var_unit, w.item_ag, w.allscen1, w.allscen2, w.allscen3, w.year,
    w.value AS world_value, count(*) AS regions, sum(r.value) AS regions_sum,
    coalesce(sum(r.value) FILTER (r.anyregion NOT IN ('ROW', 'CHE')), 0) AS reported_sum,
    abs(min(w.value) - sum(r.value)) <= 0.001 * sum(abs(r.value)) AS closes
FROM means w JOIN means r
    ON (w.allrun, w.var_id, w.var_unit, w.item_ag, w.allscen1, w.allscen2, w.allscen3, w.year)
    IS NOT DISTINCT FROM
        (r.allrun, r.var_id, r.var_unit, r.item_ag, r.allscen1, r.allscen2, r.allscen3, r.year)
WHERE w.anyregion = 'WLD' AND r.anyregion <> 'WLD'
    AND w.var_unit IN ('1000 t', '1000 ha', 'Mt CO2eq/yr', 'Mln pers')
GROUP BY ALL
