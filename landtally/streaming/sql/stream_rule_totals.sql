WITH $winning_deliveries,
raw AS (SELECT $raw_labels, value FROM winners WHERE NOT withdrawn),
$ascii_trimmed,
$typed_facts,
$recoded_facts
SELECT rule_name, var_id, var_unit, anyregion, item_ag, allscen1, allscen2, allscen3, year,
    $strict_sum AS value, count(*) AS source_rows
FROM recoded WHERE summed GROUP BY ALL
