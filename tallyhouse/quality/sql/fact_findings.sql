-- Which of `subscriptions` and `payments` are missing from `subscription_facts` and `payment_facts`.
SELECT
    'dimensional.fact_subscription' AS table_name,
    source_sub_id AS record_id,
    'MISSING_FK' AS issue_type,
    '' AS detail_key,
    format(
        'source_customer_id = {}, start_date = {} has no matching fact_subscription row',
        source_customer_id, start_date
    ) AS detail
FROM subscriptions
WHERE source_sub_id NOT IN (SELECT sub_id FROM subscription_facts)
UNION ALL
SELECT
    'dimensional.fact_transaction', source_tx_id, 'MISSING_FK', '',
    format('source_tx_id = {} has no matching fact_transaction row', source_tx_id)
FROM payments
WHERE source_tx_id NOT IN (SELECT tx_id FROM payment_facts)
