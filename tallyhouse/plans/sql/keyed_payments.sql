-- The fact rows of `payments`, given `subscription_facts`.
SELECT
    source_tx_id AS tx_id,
    sub_id, source_customer_id, customer_valid_from, source_plan_id,
    strftime(tx_date, '%Y%m%d')::INT AS date_key,
    p.amount,
    status = 'Success' AS is_success,
    status = 'Failed' AS is_failed,
    status = 'Refunded' AS is_refunded
FROM payments p
JOIN subscription_facts ON sub_id = source_sub_id
