lists AS (FROM report_filters WHERE preset = 'legacy'),
facts AS (
    SELECT i1 AS allrun, i3 AS var_id, i4 AS var_unit, replace(i5, 'World', 'WLD') AS anyregion,
        i6 AS item_ag, i7 AS allscen1, i8 AS allscen2, i9 AS allscen3, i10 AS year_text, value
    FROM output_legacy
),
$recoded_facts,
run_rows AS (
    SELECT * EXCLUDE rule_id FROM recoded WHERE in_legacy AND NOT summed
    UNION ALL
    SELECT * EXCLUDE (rule_id, value), $strict_sum
    FROM recoded WHERE in_legacy AND summed GROUP BY ALL
),
template AS (
    SELECT 'LANDMODEL' AS model, coalesce(allrun, 'NA') || '-' || $joined_name AS scenario,
        anyregion AS region, item_ag AS item, var_id AS variable,
        CASE WHEN regexp_full_match(year_text, '[0-9]{4}') THEN year_text::INTEGER END AS year,
        var_unit AS unit, value
    FROM run_rows
),
$reportable_rows
