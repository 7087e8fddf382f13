$model_facts,
-- facts -> means: one finite value per run and labels
means AS (
    SELECT * EXCLUDE value, avg(value) AS value FROM facts WHERE isfinite(value) GROUP BY ALL
)
