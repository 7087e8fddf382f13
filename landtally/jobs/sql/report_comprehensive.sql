WITH lists AS (FROM report_filters WHERE preset = 'comprehensive'),
$comprehensive_template,
$filtered_report
SELECT * FROM report
