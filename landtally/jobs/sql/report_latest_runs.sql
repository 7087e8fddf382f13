WITH raw AS (
    FROM output_ag
    QUALIFY rank() OVER (
        PARTITION BY trim(allscen1, $ascii_space), trim(allscen2, $ascii_space),
            trim(allscen3, $ascii_space)
        ORDER BY trim(allrun, $ascii_space) DESC NULLS LAST) = 1
),
$standard_report
SELECT * FROM report
