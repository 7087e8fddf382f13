WITH $run_means,
areas AS (
    SELECT {allrun: allrun, var_unit: var_unit, anyregion: anyregion,
            allscen1: allscen1, allscen2: allscen2, allscen3: allscen3} AS place,
        year, item_ag, value
    FROM means
    WHERE var_id = 'LAND2' AND year IS NOT NULL AND item_ag IN (
        '1.1.AnnualCrp', '1.2.1.PlantationFoodCrp', '1.2.2.PlantationEnerCrp', '1.3.OthCrpLnd',
        '2.Grassland', '3.Forest', '4.OthNatLand', '5.OthLand')
    QUALIFY count(*) OVER (PARTITION BY place, year) = 8
),
steps AS (
    SELECT *, lead(year) OVER later AS to_year, lead(value) OVER later AS next_value
    FROM areas WINDOW later AS (PARTITION BY place, item_ag ORDER BY year)
),
changes AS (
    SELECT *, next_value - value AS rise,
        greatest(sum(greatest(rise, 0)) OVER period, sum(greatest(-rise, 0)) OVER period)
            AS turnover
    FROM steps WHERE abs(next_value - value) > 0.000001 * greatest(abs(value), abs(next_value))
    WINDOW period AS (PARTITION BY place, year)
)
SELECT unnest(loss.place), loss.year AS from_year, loss.to_year,
    loss.item_ag AS from_class, gain.item_ag AS to_class,
    -loss.rise * gain.rise / loss.turnover AS area
FROM changes AS loss
JOIN changes AS gain ON gain.place IS NOT DISTINCT FROM loss.place AND gain.year = loss.year
WHERE loss.rise < 0 AND gain.rise > 0
