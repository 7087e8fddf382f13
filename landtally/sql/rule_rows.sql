$recoded_facts,
-- recoded -> rule_rows: single rows, and totals across runs
rule_rows AS (
    SELECT rule_name, var_id, var_unit, anyregion, item_ag, allscen1, allscen2, allscen3, year,
        value, 1::BIGINT AS source_rows
    FROM recoded WHERE NOT summed
    UNION ALL
    SELECT rule_name, var_id, var_unit, anyregion, item_ag, allscen1, allscen2, allscen3, year,
        $strict_sum, count(*)
    FROM recoded WHERE summed GROUP BY ALL
)
