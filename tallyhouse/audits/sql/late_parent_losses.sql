-- Rows of the first run's window that would be accepted after the second.
WITH ${runs 2026-01-01, 2027-01-01},
customers AS (FROM next_customers_2),
plans AS (FROM next_plans_2),
subscriptions AS (FROM next_subscriptions_2),
lost_subscriptions AS (
    WITH raw_subscriptions AS (
        FROM subscription_state_2
        WHERE ingested_at > '1900-01-01'
            AND ingested_at <= '2026-01-01'
            AND sub_id NOT IN (SELECT source_sub_id FROM subscriptions)
    )
    FROM ${accepted_subscriptions}
    ANTI JOIN subscriptions USING (source_customer_id, source_plan_id, start_date)
),
lost_payments AS (
    WITH raw_transactions AS (
        FROM payment_state_2
        WHERE ingested_at > '1900-01-01'
            AND ingested_at <= '2026-01-01'
            AND tx_id NOT IN (SELECT source_tx_id FROM next_payments_2)
    )
    FROM ${accepted_payments}
    ANTI JOIN next_payments_2 USING (source_sub_id, tx_date, status)
)
SELECT 'raw_subscriptions' AS table_name, sub_id AS record_id, customer_id AS parent_id, amount, ingested_at
FROM subscription_state_2
SEMI JOIN lost_subscriptions ON source_sub_id = sub_id
UNION ALL
SELECT 'raw_transactions', tx_id, sub_id, amount, ingested_at
FROM payment_state_2
SEMI JOIN lost_payments ON source_tx_id = tx_id
