-- Every value of every distinct image against the same value of the image before it.
-- A row of nulls, which revises nothing, keeps the columns of an empty table in the result.
WITH images AS (
    SELECT
        'raw_customers' AS table_name,
        customer_id AS id,
        ingested_at, change_id,
        ['company_name', 'country', 'industry', 'signup_date'] AS names,
        [company_name, country, industry, signup_date::VARCHAR] AS texts
    FROM (FROM raw_customers UNION BY NAME FROM customer_changes UNION BY NAME SELECT NULL AS change_id)
    UNION ALL
    SELECT
        'raw_plans', plan_id, ingested_at, change_id,
        ['plan_name', 'plan_type', 'billing_cycle_months', 'category', 'base_price'],
        [plan_name, plan_type, billing_cycle_months::VARCHAR, category, base_price::VARCHAR]
    FROM (FROM raw_plans UNION BY NAME FROM plan_changes UNION BY NAME SELECT NULL AS change_id)
    UNION ALL
    SELECT
        'raw_subscriptions', sub_id, ingested_at, change_id,
        ['customer_id', 'plan_id', 'start_date', 'end_date', 'amount'],
        [customer_id::VARCHAR, plan_id::VARCHAR, start_date::VARCHAR, end_date::VARCHAR, amount::VARCHAR]
    FROM (FROM raw_subscriptions UNION BY NAME FROM subscription_changes UNION BY NAME SELECT NULL AS change_id)
    UNION ALL
    SELECT
        'raw_transactions', tx_id, ingested_at, change_id,
        ['sub_id', 'tx_date', 'status', 'amount'],
        [sub_id::VARCHAR, tx_date::VARCHAR, status, amount::VARCHAR]
    FROM (FROM raw_transactions UNION BY NAME FROM transaction_changes UNION BY NAME SELECT NULL AS change_id)
),
paired AS (
    SELECT
        *,
        lag(texts) OVER (PARTITION BY table_name, id ORDER BY ingested_at, change_id NULLS FIRST) AS earlier
    FROM images
),
cells AS (
    SELECT
        table_name,
        earlier IS NOT NULL AS is_revision,
        unnest(names) AS column_name,
        unnest(earlier) AS was,
        unnest(texts) AS became
    FROM paired
)
SELECT
    table_name, column_name,
    count(*) FILTER (is_revision) AS revisions,
    count(*) FILTER (is_revision AND was IS DISTINCT FROM became) AS changed,
    count(was) FILTER (became IS NULL) AS cleared,
    count(became) FILTER (is_revision AND was IS NULL) AS filled
FROM cells
GROUP BY ALL
