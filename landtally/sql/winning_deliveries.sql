-- fact_deliveries -> winners: the last computed version of each fact
winners AS (
    SELECT *, count(*) OVER fact AS versions
    FROM (SELECT DISTINCT * FROM fact_deliveries)
    WINDOW fact AS (PARTITION BY
        allrun, var_id, var_unit, anyregion, item_ag, allscen1, allscen2, allscen3, scenyear)
    QUALIFY row_number() OVER (fact ORDER BY computed_at DESC NULLS LAST, delivery_id DESC) = 1
)
