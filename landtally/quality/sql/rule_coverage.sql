WITH raw AS (SELECT if(value IS NULL, 'null', 'given') AS own_value, * FROM output_ag),
$ascii_trimmed,
$typed_facts,
$recoded_facts,
expected AS (
    SELECT allrun, unnest((SELECT list(rule_id) FROM report_rules)) AS rule_id
    FROM (SELECT DISTINCT allrun FROM facts)
)
SELECT e.allrun, e.rule_id, r.rule_name, r.dst_var, count(m.rule_id) AS fact_rows,
    count(m.rule_id) FILTER (m.own_value = 'null') AS null_values,
    count(m.rule_id) FILTER (m.var_unit IS NULL) AS null_units
FROM expected e
JOIN report_rules r ON r.rule_id = e.rule_id
LEFT JOIN recoded m ON m.rule_id = e.rule_id AND m.allrun IS NOT DISTINCT FROM e.allrun
GROUP BY ALL
