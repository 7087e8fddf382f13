WITH lists AS (FROM report_filters WHERE preset = 'soc'),
$comprehensive_template,
$filtered_report
SELECT * REPLACE ('LANDMODEL_SOC' AS model) FROM report
