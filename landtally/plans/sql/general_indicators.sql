WITH $model_facts,
$recoded_facts
SELECT var_id, var_unit, anyregion, item_ag, allscen1, allscen2, allscen3, year, value
FROM recoded WHERE rule_name = 'general'
