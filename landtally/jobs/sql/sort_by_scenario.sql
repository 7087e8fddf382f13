SELECT row_number() OVER (ORDER BY
    scenario NULLS FIRST, model NULLS FIRST, region NULLS FIRST, item NULLS FIRST,
    variable NULLS FIRST, year NULLS FIRST, unit NULLS FIRST, value NULLS FIRST) AS line_no, *
FROM published_reports
