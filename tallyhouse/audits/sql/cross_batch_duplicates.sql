-- Clean rows that repeat a natural key after two runs.
WITH ${runs 2026-01-01, 2027-01-01}
FROM (
    SELECT
        'clean_customers' AS table_name,
        source_customer_id AS record_id,
        min(source_customer_id) OVER (
            PARTITION BY upper(replace(company_name, 'ß', 'ss')),
            upper(replace(country, 'ß', 'ss')),
            signup_date
        ) AS duplicate_of,
        created_at,
        NULL::DECIMAL(12, 2) AS amount
    FROM next_customers_2
    UNION ALL
    SELECT
        'clean_plans', source_plan_id,
        min(source_plan_id) OVER (PARTITION BY upper(replace(plan_name, 'ß', 'ss')), plan_type),
        created_at, base_price
    FROM next_plans_2
    UNION ALL
    SELECT
        'clean_subscriptions', source_sub_id,
        min(source_sub_id) OVER (PARTITION BY source_customer_id, source_plan_id, start_date),
        created_at, amount
    FROM next_subscriptions_2
    UNION ALL
    SELECT
        'clean_transactions', source_tx_id,
        min(source_tx_id) OVER (PARTITION BY source_sub_id, tx_date, status),
        created_at, amount
    FROM next_payments_2
)
WHERE duplicate_of < record_id
