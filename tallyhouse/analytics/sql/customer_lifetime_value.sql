-- Each customer's subscriptions and money.
WITH held AS (
    SELECT
        customer_id,
        count(*) AS subscriptions,
        count(*) FILTER (end_date IS NULL) AS still_open,
        min(start_date) AS first_start
    FROM ${subscription_details}
    GROUP BY ALL
)
SELECT
    source_customer_id AS customer_id,
    c.country,
    coalesce(subscriptions, 0) AS subscription_count,
    coalesce(still_open, 0) AS open_count,
    first_start AS first_start_date,
    coalesce(sum(amount) FILTER (status = 'Success'), 0)::DECIMAL(22, 2) AS collected,
    coalesce(sum(amount) FILTER (status = 'Refunded'), 0)::DECIMAL(22, 2) AS refunded,
    (collected - refunded)::DECIMAL(22, 2) AS net_value,
    count(*) FILTER (status = 'Failed') AS failed_count,
    max(tx_date) FILTER (status = 'Success') AS last_payment_date
FROM ${clean_customers} c
LEFT JOIN held ON held.customer_id = source_customer_id
LEFT JOIN ${payment_details} p ON p.customer_id = source_customer_id
GROUP BY source_customer_id, c.country, subscriptions, still_open, first_start
