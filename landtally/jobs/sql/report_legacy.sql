WITH $legacy_report
SELECT * FROM reportable
