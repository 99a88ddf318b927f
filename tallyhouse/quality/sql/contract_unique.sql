-- Natural keys that occur more than once.
WITH records AS (
    SELECT
        'raw_customers' AS table_name,
        customer_id AS id,
        ingested_at,
        [
            upper(replace(company_name, 'ß', 'ss')), upper(replace(country, 'ß', 'ss')), signup_date::VARCHAR
        ] AS natural_key
    FROM raw_customers
    UNION ALL
    SELECT 'raw_plans', plan_id, ingested_at, [upper(replace(plan_name, 'ß', 'ss')), plan_type]
    FROM raw_plans
    UNION ALL
    SELECT
        'raw_subscriptions', sub_id, ingested_at,
        [customer_id::VARCHAR, plan_id::VARCHAR, start_date::VARCHAR]
    FROM raw_subscriptions
    UNION ALL
    SELECT 'raw_transactions', tx_id, ingested_at, [sub_id::VARCHAR, tx_date::VARCHAR, status]
    FROM raw_transactions
)
SELECT
    table_name,
    min(id) AS first_id,
    max(id) AS last_id,
    count(*) AS row_count,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM records
WHERE list_count(natural_key) = len(natural_key)
GROUP BY table_name, natural_key
HAVING row_count > 1
