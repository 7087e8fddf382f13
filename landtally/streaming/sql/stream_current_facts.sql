WITH $winning_deliveries
SELECT $raw_labels, delivery_id, computed_at, value, withdrawn, versions FROM winners
