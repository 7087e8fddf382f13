WITH $export_facts,
raw AS (SELECT $raw_labels, value FROM exported WHERE status = 'ok'),
$standard_report
SELECT * FROM report
