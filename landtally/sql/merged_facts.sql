$winning_deliveries,
-- output_ag, winners -> merged
merged AS (
    SELECT $raw_labels, value, NULL::BIGINT AS delivery_id
    FROM (SELECT *, [$raw_labels] AS labels FROM output_ag) f
    ANTI JOIN (SELECT [$raw_labels] AS labels FROM winners) w
        ON f.labels IS NOT DISTINCT FROM w.labels
    UNION ALL
    SELECT $raw_labels, value, delivery_id FROM winners WHERE NOT withdrawn
)
