WITH $model_facts,
classes(land_class, code) AS (
    VALUES ('0.TotLand', 'TOT'), ('1.2.2.PlantationEnerCrp', 'ECP'), ('2.Grassland', 'GRS'),
        ('3.Forest', 'FOR'), ('4.OthNatLand', 'ONV'), ('5.OthLand', 'NLD')
)
SELECT 'LAND' AS var_id, var_unit, anyregion, code AS item_ag,
    allscen1, allscen2, allscen3, year, value
FROM facts JOIN classes ON land_class = facts.item_ag WHERE var_id = 'LAND2'
