WITH $model_facts
SELECT 'E' || var_id AS var_id,
    CASE var_unit WHEN 'Mt CH4/yr' THEN 'ktCH4' WHEN 'Mt N2O/yr' THEN 'ktN2O' END AS var_unit,
    anyregion, item_ag, allscen1, allscen2, allscen3, year, value / 1000 AS value
FROM facts WHERE var_id IN ('CH4', 'N2O')
