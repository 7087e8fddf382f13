WITH raw AS (FROM output_ag),
$standard_report
SELECT * FROM report
