WITH $run_means,
totals AS (FROM means WHERE item_ag = 'TOT')
SELECT e.allscen1, e.anyregion, e.year, count(*) AS points,
    exp(regr_intercept(ln(e.value), p.value)) AS unpriced_emissions,
    exp(regr_slope(ln(e.value), p.value)) AS factor_per_dollar
FROM totals e JOIN totals p
    ON (e.allrun, e.anyregion, e.allscen1, e.allscen2, e.allscen3, e.year)
    IS NOT DISTINCT FROM (p.allrun, p.anyregion, p.allscen1, p.allscen2, p.allscen3, p.year)
WHERE e.var_id = 'EMIS' AND e.var_unit = 'Mt CO2eq/yr' AND e.value > 0
    AND p.var_id = 'CTAX' AND p.var_unit = 'USD/tCO2e'
GROUP BY ALL HAVING count(*) >= 3 AND max(p.value) - min(p.value) >= 1
