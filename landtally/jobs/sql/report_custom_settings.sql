WITH edited_rules AS (
    SELECT * REPLACE (if(rule_name = 'gas', 0.001, divisor) AS divisor) FROM report_rules
)
SELECT * FROM (
    WITH report_rules AS (FROM edited_rules),
    raw AS (FROM output_ag),
    $standard_template
    SELECT * REPLACE ('LANDMODEL_OUTLOOK' AS model) FROM template
    WHERE year BETWEEN 2000 AND 2050 AND year % 5 = 0
        AND variable NOT IN ('FRTIN', 'FRTON', 'FRTIP', 'FRTOP')
        AND (item IS NULL OR item NOT IN ('ALL', 'ONV', '1.1.AnnualCrp'))
)
