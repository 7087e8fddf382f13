WITH checked AS (
    SELECT *, CASE
        WHEN year IS NULL OR len(
            [f FOR f IN [model, scenario, region, item, variable, unit] IF f <> '']) < 6
            THEN 'missing_field'
        WHEN variable NOT IN (SELECT dst_var FROM report_rules) THEN 'unknown_variable'
        WHEN NOT EXISTS (
            FROM report_rules r LEFT JOIN unit_maps u ON r.unit_map = u.unit_map
            WHERE dst_var = p.variable AND (r.unit_map IS NULL OR dst_unit = p.unit)
        ) THEN 'wrong_unit'
        WHEN year NOT IN $decades THEN 'off_year'
        WHEN EXISTS (
            FROM report_filters WHERE preset = 'standard' AND code = CASE list_name
                WHEN 'drop_region' THEN p.region WHEN 'drop_item' THEN p.item
                WHEN 'drop_variable' THEN p.variable END
        ) THEN 'excluded_code'
        WHEN value IS NULL OR NOT isfinite(value) THEN 'bad_value' END AS own_fault
    FROM published_reports p
),
judged AS (
    SELECT model, scenario,
        coalesce(own_fault, if(count(*) OVER same_key > 1, 'repeated_key', 'accepted')) AS outcome
    FROM checked
    WINDOW same_key AS (PARTITION BY own_fault, model, scenario, region, item, variable, year, unit)
)
SELECT model, scenario, count(*) AS row_count,
    count(*) FILTER (outcome = 'missing_field') AS missing_field,
    count(*) FILTER (outcome = 'unknown_variable') AS unknown_variable,
    count(*) FILTER (outcome = 'wrong_unit') AS wrong_unit,
    count(*) FILTER (outcome = 'off_year') AS off_year,
    count(*) FILTER (outcome = 'excluded_code') AS excluded_code,
    count(*) FILTER (outcome = 'bad_value') AS bad_value,
    count(*) FILTER (outcome = 'repeated_key') AS repeated_key,
    count(*) FILTER (outcome = 'accepted') AS accepted
FROM judged GROUP BY ALL
