WITH $model_facts
SELECT allrun, var_id, var_unit, coalesce(region_group, anyregion) AS anyregion, item_ag,
    allscen1, allscen2, allscen3, year, $strict_sum AS value, count(*) AS source_rows
FROM facts LEFT JOIN region_groups ON src_region = facts.anyregion
WHERE var_unit IN
    ('1000 t', '1000 t dm', '1000 ha', 'Mt CO2eq/yr', 'km3', 'Mln pers', 'Bn USD 2005')
GROUP BY ALL
