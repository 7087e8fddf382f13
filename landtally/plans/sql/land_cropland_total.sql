WITH $model_facts
SELECT 'LAND' AS var_id, var_unit, anyregion, 'CRP' AS item_ag, allscen1, allscen2, allscen3, year,
    $strict_sum AS value
FROM facts
WHERE var_id = 'LAND2' AND item_ag IN ('1.1.AnnualCrp', '1.2.1.PlantationFoodCrp', '1.3.OthCrpLnd')
GROUP BY ALL
