WITH $run_means,
years AS (
    SELECT struct_pack(allrun, anyregion, allscen1, allscen2, allscen3) AS series, year,
        min(value) FILTER (var_id = 'POPT' AND var_unit = 'Mln pers') AS people,
        min(value) FILTER (var_id = 'GDPT' AND var_unit = 'Bn USD 2005') AS income,
        min(value) FILTER (var_id = 'EMIS' AND var_unit = 'Mt CO2eq/yr') AS emitted
    FROM means WHERE item_ag = 'TOT'
    GROUP BY ALL HAVING people > 0 AND income > 0 AND emitted > 0
)
SELECT * EXCLUDE weight FROM (
    SELECT unnest(y.series), y.year, y.emitted - b.emitted AS change,
        if(change = 0, b.emitted, change / ln(y.emitted / b.emitted)) AS weight,
        weight * ln(y.people / b.people) AS from_population,
        weight * ln((y.income / y.people) / (b.income / b.people)) AS from_affluence,
        weight * ln((y.emitted / y.income) / (b.emitted / b.income)) AS from_intensity
    FROM years y JOIN years b ON y.series IS NOT DISTINCT FROM b.series
    WHERE b.year = 2020 AND y.year > 2020
)
