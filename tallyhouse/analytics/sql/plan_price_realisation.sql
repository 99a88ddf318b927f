-- Agreed amounts against list prices.
SELECT
    source_plan_id, category, base_price,
    count(amount) AS subscription_count,
    count(DISTINCT source_customer_id) AS customer_count,
    count(*) FILTER (amount < base_price) AS discounted_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_sum,
    sum(amount)::DOUBLE / (count(amount) * base_price)::DOUBLE AS realisation,
    quantile_disc(amount, 0.5) AS median_amount
FROM ${clean_plans}
LEFT JOIN ${clean_subscriptions} USING (source_plan_id)
GROUP BY source_plan_id, category, base_price
