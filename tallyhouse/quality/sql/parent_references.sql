-- Every non-null reference between raw tables, and whether its parent exists.
FROM (
    SELECT
        'raw_subscriptions' AS table_name,
        'customer_id' AS column_name,
        customer_id AS parent_id,
        sub_id AS id,
        amount,
        customer_id IN (SELECT customer_id FROM raw_customers) AS is_known
    FROM raw_subscriptions
    UNION ALL
    SELECT 'raw_subscriptions', 'plan_id', plan_id, sub_id, amount, plan_id IN (SELECT plan_id FROM raw_plans)
    FROM raw_subscriptions
    UNION ALL
    SELECT 'raw_transactions', 'sub_id', sub_id, tx_id, amount, sub_id IN (SELECT sub_id FROM raw_subscriptions)
    FROM raw_transactions
)
WHERE parent_id IS NOT NULL
