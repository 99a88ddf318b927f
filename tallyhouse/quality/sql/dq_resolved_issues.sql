-- Raw issues of the first run that the second no longer found.
WITH ${runs 2026-01-01, 2027-01-01},
records AS (
    SELECT
        'raw.raw_customers' AS table_name,
        customer_id AS record_id,
        ingested_at,
        customer_id IN (SELECT source_customer_id FROM customers_2) AS is_loaded
    FROM customer_state_2
    UNION ALL
    SELECT 'raw.raw_plans', plan_id, ingested_at, plan_id IN (SELECT source_plan_id FROM plans_2)
    FROM plan_state_2
    UNION ALL
    SELECT 'raw.raw_subscriptions', sub_id, ingested_at, sub_id IN (SELECT source_sub_id FROM subscriptions_2)
    FROM subscription_state_2
    UNION ALL
    SELECT 'raw.raw_transactions', tx_id, ingested_at, tx_id IN (SELECT source_tx_id FROM payments_2)
    FROM payment_state_2
)
SELECT
    table_name, record_id, issue_type, detail_key,
    ingested_at > '2026-01-01' AS was_edited,
    (
        SELECT count(*)
        FROM log_2 o
        WHERE o.table_name = l.table_name AND o.record_id = l.record_id AND o.last_seen_run_id = 2
    ) AS open_issues,
    is_loaded
FROM log_2 l
JOIN records USING (table_name, record_id)
WHERE last_seen_run_id = 1 AND (SELECT completed FROM verdict_2)
