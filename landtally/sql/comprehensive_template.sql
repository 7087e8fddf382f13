raw AS (FROM output_ag),
$unicode_trimmed,
$typed_facts,
$rule_rows,
template AS (
    SELECT 'LANDMODEL' AS model, coalesce(allscen3, 'NA') AS scenario,
        anyregion AS region, item_ag AS item, var_id AS variable, year, var_unit AS unit, value
    FROM rule_rows
)
