WITH $run_means,
flows AS (
    SELECT allrun, anyregion, item_ag, allscen1, allscen2, allscen3, year,
        max(value) FILTER (var_id = 'EMIS') AS emitted, max(value) FILTER (var_id = 'Prod') AS made,
        max(value) FILTER (var_id = 'IMPO') AS bought, max(value) FILTER (var_id = 'EXPO') AS sold
    FROM means
    WHERE anyregion <> 'WLD' AND (
        var_id = 'EMIS' AND var_unit = 'Mt CO2eq/yr'
        OR var_id IN ('Prod', 'IMPO', 'EXPO') AND var_unit = '1000 t' AND value > 0
    )
    GROUP BY ALL
),
sent AS (
    SELECT *, coalesce(emitted, 0) AS produced,
        coalesce(bought / sum(bought) OVER market, 0) AS import_share,
        if(count(bought) OVER market > 0, produced * least(1, coalesce(sold / made, 0)), 0)
            AS exported
    FROM flows
    WINDOW market AS (PARTITION BY allrun, item_ag, allscen1, allscen2, allscen3, year)
    QUALIFY count(emitted) OVER market > 0
)
SELECT allrun, anyregion, item_ag, allscen1, allscen2, allscen3, year, produced, exported,
    import_share * sum(exported) OVER market AS imported,
    produced - exported + imported AS consumed
FROM sent
WINDOW market AS (PARTITION BY allrun, item_ag, allscen1, allscen2, allscen3, year)
