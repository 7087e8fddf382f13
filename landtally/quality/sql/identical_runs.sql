WITH $model_facts,
runs AS (
    SELECT allrun, count(*) AS fact_rows,
        list_sort(list(struct_pack(var_id, var_unit, anyregion, item_ag, year, value))) AS content
    FROM facts WHERE allrun IS NOT NULL GROUP BY allrun
)
SELECT unnest(list(allrun)) AS allrun, min(allrun) AS first_run, count(*) AS group_size, fact_rows
FROM runs GROUP BY content, fact_rows HAVING count(*) > 1
