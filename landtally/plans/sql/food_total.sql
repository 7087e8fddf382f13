WITH $model_facts
SELECT 'FOOD' AS var_id, var_unit, anyregion, item_ag, allscen1, allscen2, allscen3, year,
    $strict_sum AS value
FROM facts WHERE var_id IN ('food', 'WAST') AND var_unit = '1000 t'
GROUP BY ALL
