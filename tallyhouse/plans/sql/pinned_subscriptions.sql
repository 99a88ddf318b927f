-- The fact rows of `subscriptions`, given clean `payments` and customer `versions`.
SELECT
    s.source_sub_id AS sub_id,
    s.source_customer_id,
    valid_from AS customer_valid_from,
    source_plan_id,
    strftime(start_date, '%Y%m%d')::INT AS start_date_key,
    strftime(end_date, '%Y%m%d')::INT AS end_date_key,
    s.amount,
    date_diff('day', start_date, end_date)::INT AS subscription_duration_days,
    end_date IS NULL AS is_active,
    count(if(status = 'Success', 1, NULL))::INT AS total_successful_payments,
    count(if(status = 'Failed', 1, NULL))::INT AS total_failed_payments,
    count(if(status = 'Refunded', 1, NULL))::INT AS total_refunded_payments,
    sum(if(status = 'Success', p.amount, 0))::DECIMAL(12, 2) AS sum_successful_payments
FROM subscriptions s
ASOF JOIN versions v ON v.source_customer_id = s.source_customer_id AND valid_from <= start_date
LEFT JOIN payments p ON p.source_sub_id = s.source_sub_id
GROUP BY ALL
