-- Clean subscriptions under their source ids, with their customer's and plan's attributes.
SELECT
    source_sub_id AS sub_id,
    source_customer_id AS customer_id,
    source_plan_id AS plan_id,
    start_date, end_date, amount, company_name, country,
    category AS plan_category,
    plan_type, billing_cycle_months, base_price,
    (
        (amount * 200)::BIGINT + billing_cycle_months
    ) // (2::BIGINT * billing_cycle_months) * 0.01 AS monthly_revenue
FROM ${clean_subscriptions}
JOIN ${clean_customers} USING (source_customer_id)
JOIN ${clean_plans} USING (source_plan_id)
