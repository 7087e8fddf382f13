WITH raw AS (FROM output_ag),
$unicode_trimmed,
$typed_facts
SELECT * EXCLUDE (allrun, value), value FROM facts
