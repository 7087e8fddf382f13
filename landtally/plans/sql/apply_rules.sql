WITH $model_facts,
$rule_rows
SELECT * FROM rule_rows
