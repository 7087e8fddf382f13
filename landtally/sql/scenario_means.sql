$model_facts,
-- facts -> means: one finite value per labels, across runs
means AS (
    SELECT * EXCLUDE (allrun, value), avg(value) AS value
    FROM facts WHERE isfinite(value) GROUP BY ALL
)
