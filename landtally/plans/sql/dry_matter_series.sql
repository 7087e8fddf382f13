WITH $model_facts
SELECT upper(var_id) || '_dm' AS var_id, if(var_unit = 'dm t/ha', 't/ha', '1000 t') AS var_unit,
    anyregion, item_ag, allscen1, allscen2, allscen3, year, value
FROM facts
WHERE var_unit IN ('1000 t dm', 'dm t/ha') AND var_id IN
    ('YILD', 'YIRF', 'YIIR', 'YEXO', 'food', 'Feed', 'OTHU', 'IMPO', 'EXPO', 'Prod', 'CONS', 'NETT')
