-- The mart after two runs beside a first load of the same raw state.
WITH ${runs 2026-01-01, 2027-01-01},
rebuilt AS (
    WITH raw_customers AS (FROM customer_state_2),
    raw_plans AS (FROM plan_state_2),
    raw_subscriptions AS (FROM subscription_state_2),
    raw_transactions AS (FROM payment_state_2)
    FROM ${dm_sales_performance}
)
SELECT
    calendar_month, plan_category,
    coalesce(sum(i.active_subscriptions), 0)::BIGINT AS incremental_active,
    coalesce(sum(r.active_subscriptions), 0)::BIGINT AS rebuild_active,
    coalesce(sum(i.total_collected), 0)::DECIMAL(30, 2) AS incremental_collected,
    coalesce(sum(r.total_collected), 0)::DECIMAL(30, 2) AS rebuild_collected,
    incremental_active = rebuild_active AND incremental_collected = rebuild_collected AS is_equal
FROM mart_2 i
FULL JOIN rebuilt r USING (calendar_month, plan_category, country)
GROUP BY calendar_month, plan_category
