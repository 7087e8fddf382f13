WITH lists AS (FROM report_filters WHERE preset = 'baseline'),
$comprehensive_template,
$filtered_report
SELECT * FROM report
