WITH $model_facts,
lists AS (FROM report_filters WHERE preset = 'standard'),
matches AS (
    SELECT var_id, var_unit, item_ag,
        bool_and(EXISTS (
            FROM lists WHERE list_name = 'drop_item' AND code = coalesce(dst_item, item_ag)
                OR list_name = 'drop_variable' AND code = dst_var)) AS always_dropped
    FROM (SELECT DISTINCT var_id, var_unit, item_ag FROM facts)
    JOIN report_rules ON src_var = var_id
    LEFT JOIN unit_maps USING (unit_map)
    WHERE (src_item IS NULL OR src_item = item_ag) AND (any_unit OR src_unit = var_unit)
    GROUP BY var_id, var_unit, item_ag
),
fates AS (
    SELECT allrun, CASE
        WHEN always_dropped IS NULL THEN 'unmatched'
        WHEN year IS NULL OR year NOT IN $decades THEN 'off_year'
        WHEN anyregion IN (SELECT code FROM lists WHERE list_name = 'drop_region')
            THEN 'dropped_region'
        WHEN always_dropped THEN 'dropped_code'
        ELSE 'reported' END AS fate
    FROM facts f LEFT JOIN matches m
        ON [f.var_id, f.var_unit, f.item_ag] IS NOT DISTINCT FROM [m.var_id, m.var_unit, m.item_ag]
)
SELECT allrun, count(*) AS fact_rows,
    count(*) FILTER (fate = 'unmatched') AS unmatched,
    count(*) FILTER (fate = 'off_year') AS off_year,
    count(*) FILTER (fate = 'dropped_region') AS dropped_region,
    count(*) FILTER (fate = 'dropped_code') AS dropped_code,
    count(*) FILTER (fate = 'reported') AS reported
FROM fates GROUP BY allrun
