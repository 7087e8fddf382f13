WITH $model_facts,
goals AS (
    SELECT allscen1, anyregion, year, allrun,
        max(value) FILTER (var_id = 'EMIS' AND var_unit = 'Mt CO2eq/yr' AND item_ag = 'TOT')
            AS emissions,
        max(value) FILTER (var_id = 'CTAX' AND var_unit = 'USD/tCO2e' AND item_ag = 'TOT')
            AS carbon_price,
        min(value) FILTER (var_id = 'LAND2' AND var_unit = '1000 ha' AND item_ag = '3.Forest')
            AS forest_area
    FROM facts WHERE isfinite(value) GROUP BY ALL
),
candidates AS (FROM goals WHERE COLUMNS(*) IS NOT NULL),
beaten AS (
    SELECT allscen1, anyregion, year, loser.allrun, winner.allrun AS winner, winner.emissions
    FROM candidates AS loser JOIN candidates AS winner USING (allscen1, anyregion, year)
    WHERE winner.emissions <= loser.emissions AND winner.carbon_price <= loser.carbon_price
        AND winner.forest_area >= loser.forest_area
        AND (winner.emissions < loser.emissions OR winner.carbon_price < loser.carbon_price
            OR winner.forest_area > loser.forest_area)
),
better AS (
    SELECT allscen1, anyregion, year, allrun, first(winner ORDER BY emissions, winner) AS better_run
    FROM beaten
    ANTI JOIN (SELECT allscen1, anyregion, year, allrun AS winner FROM beaten)
        USING (allscen1, anyregion, year, winner)
    GROUP BY ALL
)
SELECT candidates.*, better_run IS NULL AS efficient, better_run
FROM candidates LEFT JOIN better USING (allscen1, anyregion, year, allrun)
