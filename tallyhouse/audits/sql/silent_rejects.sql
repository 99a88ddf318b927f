-- Raw rows that are neither kept nor logged.
WITH reasons AS (
    SELECT 'raw_plans' AS table_name, plan_id AS record_id, 'ZERO_PRICE' AS reason, base_price AS amount
    FROM raw_plans
    UNION ALL
    SELECT
        'raw_subscriptions', sub_id,
        CASE
            WHEN amount IS NULL THEN 'NULL_AMOUNT'
            WHEN customer_id NOT IN (SELECT source_customer_id FROM ${clean_customers}) THEN 'CUSTOMER_REJECTED'
            ELSE 'PLAN_REJECTED'
        END,
        amount
    FROM raw_subscriptions
    UNION ALL
    SELECT 'raw_transactions', tx_id, 'SUBSCRIPTION_REJECTED', amount
    FROM raw_transactions
)
SELECT table_name, record_id, reason, amount
FROM ${record_fates}
LEFT JOIN reasons USING (table_name, record_id)
WHERE issues = 0 AND NOT is_kept
