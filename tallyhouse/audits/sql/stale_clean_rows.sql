-- Clean values that differ from the raw state after two runs.
WITH ${runs 2026-01-01, 2027-01-01},
pairs AS (
    SELECT
        'clean_customers' AS table_name,
        customer_id AS record_id,
        ['company_name', 'country', 'industry', 'signup_date'] AS names,
        [c.company_name, c.country, c.industry, c.signup_date::VARCHAR] AS clean,
        [r.company_name, r.country, r.industry, r.signup_date::VARCHAR] AS raw
    FROM next_customers_2 c
    JOIN customer_state_2 r ON customer_id = source_customer_id
    UNION ALL
    SELECT
        'clean_plans', plan_id,
        ['plan_name', 'plan_type', 'billing_cycle_months', 'category', 'base_price'],
        [c.plan_name, c.plan_type, c.billing_cycle_months::VARCHAR, c.category, c.base_price::VARCHAR],
        [r.plan_name, r.plan_type, r.billing_cycle_months::VARCHAR, r.category, r.base_price::VARCHAR]
    FROM next_plans_2 c
    JOIN plan_state_2 r ON plan_id = source_plan_id
    UNION ALL
    SELECT
        'clean_subscriptions', sub_id,
        ['customer_id', 'plan_id', 'start_date', 'end_date', 'amount'],
        [
            source_customer_id::VARCHAR, source_plan_id::VARCHAR, c.start_date::VARCHAR, c.end_date::VARCHAR,
            c.amount::VARCHAR
        ],
        [customer_id::VARCHAR, plan_id::VARCHAR, r.start_date::VARCHAR, r.end_date::VARCHAR, r.amount::VARCHAR]
    FROM next_subscriptions_2 c
    JOIN subscription_state_2 r ON sub_id = source_sub_id
    UNION ALL
    SELECT
        'clean_transactions', tx_id,
        ['sub_id', 'tx_date', 'status', 'amount'],
        [source_sub_id::VARCHAR, c.tx_date::VARCHAR, c.status, c.amount::VARCHAR],
        [sub_id::VARCHAR, r.tx_date::VARCHAR, r.status, r.amount::VARCHAR]
    FROM next_payments_2 c
    JOIN payment_state_2 r ON tx_id = source_tx_id
)
FROM (
    SELECT
        table_name, record_id,
        unnest(names) AS column_name,
        unnest(clean) AS clean_value,
        unnest(raw) AS raw_value
    FROM pairs
)
WHERE clean_value IS DISTINCT FROM raw_value
