WITH spellings AS (
    SELECT column_name, spelling, count(*) AS fact_rows,
        regexp_replace(spelling, $unicode_padding, '', 'g') AS bare
    FROM output_ag UNPIVOT (spelling FOR column_name IN
        (allrun, var_id, var_unit, anyregion, item_ag, allscen1, allscen2, allscen3))
    GROUP BY ALL
)
SELECT column_name, spelling, first(spelling) OVER alike AS usual, fact_rows,
    CASE WHEN trim(spelling, $ascii_space) = trim(usual, $ascii_space) THEN 'ascii_trim'
        WHEN bare = first(bare) OVER alike THEN 'unicode_trim'
        ELSE 'manual' END AS repair
FROM spellings
WINDOW alike AS (
    PARTITION BY column_name,
        translate(bare, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ORDER BY fact_rows DESC, spelling)
QUALIFY spelling <> usual
