lists AS (FROM report_filters WHERE preset = 'standard'),
$standard_template,
$filtered_report
