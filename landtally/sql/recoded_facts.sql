-- facts -> recoded: one row per fact and matching rule
recoded AS (
    SELECT r.rule_id, r.rule_name, r.summed, r.in_legacy, f.* REPLACE (
        r.dst_var AS var_id,
        if(r.unit_map IS NULL, f.var_unit, u.dst_unit) AS var_unit,
        coalesce(r.dst_item, f.item_ag) AS item_ag,
        f.value / nullif(r.divisor, 0) AS value)
    FROM facts f
    JOIN report_rules r ON r.src_var = f.var_id
    LEFT JOIN unit_maps u ON u.unit_map = r.unit_map AND u.src_unit = f.var_unit
    WHERE (r.src_item IS NULL OR r.src_item = f.item_ag) AND (r.any_unit OR u.src_unit IS NOT NULL)
)
