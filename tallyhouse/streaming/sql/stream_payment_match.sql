-- Each payment with its subscription, if that arrived at most 168 hours after it.
SELECT
    tx_id,
    CASE
        WHEN s.sub_id IS NULL THEN 'EXPIRED'
        WHEN s.ingested_at > t.ingested_at THEN 'WAITED'
        ELSE 'READY'
    END AS outcome,
    customer_id, plan_id,
    if(
        s.sub_id IS NULL, NULL, greatest(epoch_us(s.ingested_at) - epoch_us(t.ingested_at), 0) // 1000000
    ) AS wait_seconds
FROM raw_transactions t
LEFT JOIN raw_subscriptions s ON s.sub_id = t.sub_id AND s.ingested_at <= t.ingested_at + INTERVAL 168 HOURS
