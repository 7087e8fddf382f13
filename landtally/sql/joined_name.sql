coalesce(allscen1, 'NA') || '-' || coalesce(allscen2, 'NA') || '-' || coalesce(allscen3, 'NA')
