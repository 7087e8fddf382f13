SELECT trim(allrun, $ascii_space) AS allrun, date_trunc('hour', computed_at) AS hour_start,
    count(*) AS deliveries, count(*) FILTER (withdrawn) AS withdrawals,
    count(*) FILTER (received_at > computed_at + INTERVAL 3600 SECONDS) AS late,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM fact_deliveries) WHERE computed_at IS NOT NULL
GROUP BY ALL
