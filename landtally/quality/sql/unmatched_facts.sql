WITH $model_facts
SELECT var_id, var_unit, reason, count(*) AS fact_rows, count(DISTINCT allrun) AS runs
FROM (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM report_rules WHERE src_var = var_id) THEN 'variable'
        WHEN NOT EXISTS (
            FROM report_rules WHERE src_var = var_id AND (src_item IS NULL OR src_item = item_ag)
        ) THEN 'item'
        WHEN NOT EXISTS (
            FROM report_rules LEFT JOIN unit_maps USING (unit_map)
            WHERE src_var = var_id AND (src_item IS NULL OR src_item = item_ag)
                AND (any_unit OR src_unit = var_unit)
        ) THEN 'unit' END AS reason
    FROM facts
)
WHERE reason IS NOT NULL
GROUP BY ALL
