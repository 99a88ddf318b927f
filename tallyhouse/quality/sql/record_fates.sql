-- Each raw record with the number of its issues and whether a first load keeps it.
WITH records AS (
    SELECT
        'raw_customers' AS table_name,
        customer_id AS record_id,
        ingested_at,
        customer_id IN (SELECT source_customer_id FROM ${clean_customers}) AS is_kept
    FROM raw_customers
    UNION ALL
    SELECT 'raw_plans', plan_id, ingested_at, plan_id IN (SELECT source_plan_id FROM ${clean_plans})
    FROM raw_plans
    UNION ALL
    SELECT
        'raw_subscriptions', sub_id, ingested_at,
        sub_id IN (SELECT source_sub_id FROM ${clean_subscriptions})
    FROM raw_subscriptions
    UNION ALL
    SELECT 'raw_transactions', tx_id, ingested_at, tx_id IN (SELECT source_tx_id FROM ${clean_transactions})
    FROM raw_transactions
)
SELECT
    records.*,
    count(issue_type) AS issues,
    count(issue_type) FILTER (issue_type != 'DUPLICATE') AS other_issues
FROM records
LEFT JOIN ${raw_issues} USING (table_name, record_id)
GROUP BY ALL
