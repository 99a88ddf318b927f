-- The first valid record of each subscription in `raw_subscriptions`, given clean `customers` and `plans`.
SELECT DISTINCT ON (customer_id, plan_id, start_date)
    sub_id AS source_sub_id,
    source_customer_id, source_plan_id, start_date, end_date, amount, r.source_updated_at
FROM raw_subscriptions r
JOIN customers ON source_customer_id = customer_id
JOIN plans ON source_plan_id = plan_id
WHERE amount > 0
    AND start_date >= greatest(signup_date, DATE '2020-01-01')
    AND coalesce(end_date, start_date) BETWEEN start_date AND '2030-12-31'
ORDER BY source_sub_id
