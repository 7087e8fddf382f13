WITH arrivals AS (SELECT DISTINCT *, row($raw_labels) AS fact FROM fact_deliveries),
-- For each moment at which something arrives for a fact, the delivery that is then in force
in_force AS (
    SELECT known.*, moment.received_at AS since
    FROM (SELECT DISTINCT fact, received_at FROM arrivals) AS moment
    JOIN arrivals AS known
        ON known.fact IS NOT DISTINCT FROM moment.fact AND known.received_at <= moment.received_at
    QUALIFY row_number() OVER (
        PARTITION BY moment.fact, since ORDER BY computed_at DESC NULLS LAST, delivery_id DESC) = 1
)
SELECT delivery_id, $raw_labels, value,
    received_at AS valid_from, lead(received_at) OVER later AS valid_to,
    CASE lead(withdrawn) OVER later WHEN true THEN 'withdrawal' WHEN false THEN 'correction' END
        AS ended_by
FROM in_force WHERE since = received_at
WINDOW later AS (PARTITION BY fact ORDER BY received_at)
QUALIFY NOT withdrawn
