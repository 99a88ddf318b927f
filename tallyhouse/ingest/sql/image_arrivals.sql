-- When each distinct image of each record arrived.
SELECT 'raw_customers' AS table_name, customer_id AS record_id, NULL::BIGINT AS change_id, ingested_at
FROM raw_customers
UNION
SELECT 'raw_customers', customer_id, change_id, ingested_at
FROM customer_changes
UNION
SELECT 'raw_plans', plan_id, NULL, ingested_at
FROM raw_plans
UNION
SELECT 'raw_plans', plan_id, change_id, ingested_at
FROM plan_changes
UNION
SELECT 'raw_subscriptions', sub_id, NULL, ingested_at
FROM raw_subscriptions
UNION
SELECT 'raw_subscriptions', sub_id, change_id, ingested_at
FROM subscription_changes
UNION
SELECT 'raw_transactions', tx_id, NULL, ingested_at
FROM raw_transactions
UNION
SELECT 'raw_transactions', tx_id, change_id, ingested_at
FROM transaction_changes
