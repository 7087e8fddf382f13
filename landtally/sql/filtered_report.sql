$reportable_rows,
-- reportable, lists -> report: the listed scenarios, or all
report AS (
    FROM reportable
    WHERE NOT EXISTS (FROM lists WHERE list_name = 'keep_scenario')
        OR scenario IN (SELECT code FROM lists WHERE list_name = 'keep_scenario')
)
