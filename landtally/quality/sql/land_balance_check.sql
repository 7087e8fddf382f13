WITH $run_means,
land AS (
    SELECT allrun, var_unit, anyregion, allscen1, allscen2, allscen3, year,
        min(value) FILTER (item_ag = '0.TotLand') AS total_area,
        count(*) FILTER (item_ag <> '0.TotLand') AS classes,
        coalesce(sum(value) FILTER (item_ag <> '0.TotLand'), 0) AS class_area
    FROM means
    WHERE var_id = 'LAND2' AND item_ag IN (
        '0.TotLand', '1.1.AnnualCrp', '1.2.1.PlantationFoodCrp', '1.2.2.PlantationEnerCrp',
        '1.3.OthCrpLnd', '2.Grassland', '3.Forest', '4.OthNatLand', '5.OthLand')
    GROUP BY ALL
)
SELECT *, CASE WHEN classes < 8 THEN 'incomplete'
    WHEN abs(total_area - class_area) <= 0.001 * abs(total_area) THEN 'balanced'
    ELSE 'unbalanced' END AS status
FROM land WHERE total_area IS NOT NULL
