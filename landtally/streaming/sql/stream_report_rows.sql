WITH lists AS (FROM report_filters WHERE preset = 'standard'),
raw AS (
    SELECT DISTINCT delivery_id::VARCHAR AS delivery, $raw_labels, value
    FROM fact_deliveries WHERE NOT withdrawn
),
$ascii_trimmed,
$typed_facts,
$recoded_facts,
template AS (
    SELECT delivery::BIGINT AS delivery_id, rule_id, 'LANDMODEL' AS model, $joined_name AS scenario,
        anyregion AS region, item_ag AS item, var_id AS variable, year, var_unit AS unit, value
    FROM recoded WHERE NOT summed
),
$filtered_report
SELECT * FROM report
