WITH $model_facts
SELECT if(var_id = 'NUTR', 'PROTO', 'PROTI') AS var_id, 'gprt/cap/day' AS var_unit,
    anyregion, item_ag, allscen1, allscen2, allscen3, year, value
FROM facts WHERE var_id IN ('NUTR', 'NTRI') AND var_unit = 'gprot/cap/d'
