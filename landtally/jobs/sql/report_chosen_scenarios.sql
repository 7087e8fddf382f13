WITH raw AS (FROM output_ag),
$standard_report
SELECT * FROM reportable
WHERE scenario IN ('SSP2-REF-BASE', 'SSP2-NA-BASE', 'SSP1-TAX050_R0-BSALL', 'SSP9-NONE-BASE')
