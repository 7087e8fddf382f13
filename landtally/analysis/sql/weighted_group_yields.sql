WITH $run_means
SELECT y.allrun, coalesce(region_group, y.anyregion) AS region_group, y.item_ag,
    y.allscen1, y.allscen2, y.allscen3, y.year, count(*) AS regions, sum(a.value) AS area,
    sum(y.value * a.value) / sum(a.value) AS mean_yield
FROM means y JOIN means a
    ON (y.allrun, y.anyregion, y.item_ag, y.allscen1, y.allscen2, y.allscen3, y.year)
    IS NOT DISTINCT FROM
        (a.allrun, a.anyregion, a.item_ag, a.allscen1, a.allscen2, a.allscen3, a.year)
LEFT JOIN region_groups ON src_region = y.anyregion
WHERE y.var_id = 'YILD' AND y.var_unit = 't/ha'
    AND a.var_id = 'Area' AND a.var_unit = '1000 ha' AND a.value > 0
GROUP BY ALL
