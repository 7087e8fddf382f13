WITH RECURSIVE $model_facts,
ancestors AS (
    SELECT item AS leaf, parent_item AS item_group FROM item_tree t
    WHERE NOT EXISTS (FROM item_tree child WHERE child.parent_item = t.item)
    UNION
    SELECT leaf, parent_item FROM ancestors JOIN item_tree ON item = item_group
)
SELECT allrun, var_id, var_unit, anyregion, item_group, allscen1, allscen2, allscen3, year,
    $strict_sum AS value, count(DISTINCT leaf) AS leaves
FROM facts JOIN ancestors ON leaf = item_ag
WHERE var_unit IN ('1000 t', '1000 ha') AND item_group IS NOT NULL
GROUP BY ALL
