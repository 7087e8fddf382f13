-- template, lists -> reportable: decades only, and no dropped code
reportable AS (
    FROM template t
    WHERE year IN $decades
        AND NOT EXISTS (FROM lists WHERE list_name = 'drop_item' AND code = t.item)
        AND NOT EXISTS (FROM lists WHERE list_name = 'drop_region' AND code = t.region)
        AND NOT EXISTS (FROM lists WHERE list_name = 'drop_variable' AND code = t.variable)
)
