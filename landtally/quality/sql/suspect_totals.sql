WITH $model_facts,
$recoded_facts,
sizes AS (
    SELECT rule_name, count(*) AS members_expected FROM report_rules WHERE summed GROUP BY ALL
),
totals AS (
    SELECT rule_name, var_id, var_unit, anyregion, item_ag, allscen1, allscen2, allscen3, year,
        $strict_sum AS value, members_expected, count(DISTINCT rule_id) AS members_found,
        count(*) AS source_rows, count(DISTINCT [allrun]) AS runs,
        count(*) - count(value) AS null_values
    FROM recoded JOIN sizes USING (rule_name) WHERE summed GROUP BY ALL
)
SELECT * FROM totals
WHERE members_found < members_expected OR source_rows > members_found OR runs > 1 OR null_values > 0
