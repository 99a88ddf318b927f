-- Collections over the latest image of every payment.
WITH latest AS MATERIALIZED (
    SELECT DISTINCT ON (tx_id) *
    FROM (FROM raw_transactions UNION ALL BY NAME FROM transaction_changes)
    ORDER BY ingested_at DESC, change_id DESC NULLS LAST
)
SELECT
    strftime(tx_date, '%Y-%m') AS calendar_month,
    plan_category,
    count(*) AS payment_count,
    sum(amount)::DECIMAL(30, 2) AS total_collected
FROM (WITH raw_transactions AS (FROM latest) FROM ${payment_details})
WHERE status = 'Success'
GROUP BY ALL
