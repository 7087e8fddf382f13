WITH $run_means
SELECT allrun, anyregion, item_ag, allscen1, allscen2, allscen3, year,
    sum(value) FILTER (var_id IN ('Prod', 'IMPO')) AS supply,
    sum(value) FILTER (var_id IN ('CONS', 'EXPO')) AS demand
FROM means WHERE var_unit = '1000 t'
GROUP BY ALL
HAVING count(*) FILTER (var_id IN ('Prod', 'CONS')) = 2
    AND abs(supply - demand) > 0.001 * greatest(abs(supply), abs(demand))
