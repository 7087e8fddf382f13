WITH $run_means,
emissions AS (
    SELECT * EXCLUDE (var_id, var_unit),
        [allrun, anyregion, item_ag, allscen1, allscen2, allscen3] AS series
    FROM means WHERE var_id = 'EMIS' AND var_unit = 'Mt CO2eq/yr' AND year >= 2020
),
steps AS (
    SELECT *, (value + lag(value) OVER so_far) / 2 * (year - lag(year) OVER so_far) AS emitted
    FROM emissions WINDOW so_far AS (PARTITION BY series ORDER BY year)
)
SELECT * EXCLUDE (series, emitted), min(year) OVER so_far AS since_year,
    coalesce(sum(emitted) OVER so_far, 0) AS cumulative
FROM steps WINDOW so_far AS (PARTITION BY series ORDER BY year)
