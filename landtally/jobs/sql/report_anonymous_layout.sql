WITH raw($raw_labels, value) AS (FROM output_anonymous),
$standard_report
SELECT * FROM report
