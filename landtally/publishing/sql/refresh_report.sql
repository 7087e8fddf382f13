WITH $merged_facts,
raw AS (SELECT * EXCLUDE delivery_id FROM merged),
$standard_report
SELECT * FROM report
