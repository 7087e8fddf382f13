WITH $run_means,
terms(identity, var_unit, left_term, right_terms) AS (
    VALUES ('production', '1000 t', 'Prod', ['YILD', 'Area']),
        ('harvested_area', '1000 ha', 'Area', ['ARRF', 'ARIR']),
        ('net_trade', '1000 t', 'EXPO', ['NETT', 'IMPO']),
        ('consumption', '1000 t', 'CONS', ['food', 'WAST', 'Feed', 'OTHU']),
        ('emissions', 'Mt CO2eq/yr', 'EMIS', ['ECO2', 'ECH4', 'EN2O'])
),
members AS (SELECT *, unnest(list_append(right_terms, left_term)) AS var_id FROM terms),
sides AS (
    SELECT allrun, identity, min(value) FILTER (var_id = left_term) AS lhs,
        if(identity = 'production', product(value) FILTER (var_id <> left_term),
            sum(value) FILTER (var_id <> left_term)) AS rhs
    FROM means JOIN members USING (var_id)
    WHERE means.var_unit =
        CASE var_id WHEN 'YILD' THEN 't/ha' WHEN 'Area' THEN '1000 ha' ELSE members.var_unit END
    GROUP BY allrun, identity, right_terms, anyregion, item_ag, allscen1, allscen2, allscen3, year
    HAVING count(*) = len(right_terms) + 1
)
SELECT allrun, identity, count(*) AS checked, count(*) FILTER (gap > 0.001) AS violated,
    max(gap) AS largest_gap
FROM (SELECT *, if(lhs = rhs, 0, abs(lhs - rhs) / greatest(abs(lhs), abs(rhs))) AS gap FROM sides)
GROUP BY ALL
