allrun, var_id, var_unit, anyregion, item_ag, allscen1, allscen2, allscen3, scenyear
