-- The first valid record of each payment in `raw_transactions`, given clean `subscriptions`.
SELECT DISTINCT ON (sub_id, tx_date, status) tx_id AS source_tx_id, source_sub_id, tx_date, status, r.amount
FROM raw_transactions r
JOIN subscriptions ON source_sub_id = sub_id
WHERE r.amount >= 0
    AND list_contains(['Success', 'Failed', 'Refunded'], status)
    AND tx_date BETWEEN start_date AND coalesce(end_date, '2030-12-31')
ORDER BY source_tx_id
