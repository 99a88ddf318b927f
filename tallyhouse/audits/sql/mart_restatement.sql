-- Months before 2026 that the second run changed.
WITH ${runs 2026-01-01, 2027-01-01}
SELECT
    calendar_month, plan_category, country,
    CASE
        WHEN b.active_subscriptions IS NULL THEN 'ADDED'
        WHEN a.active_subscriptions IS NULL THEN 'REMOVED'
        ELSE 'CHANGED'
    END AS change_kind,
    coalesce(a.active_subscriptions, 0) - coalesce(b.active_subscriptions, 0) AS active_delta,
    coalesce(a.new_subscriptions, 0) - coalesce(b.new_subscriptions, 0) AS new_delta,
    coalesce(a.churned_subscriptions, 0) - coalesce(b.churned_subscriptions, 0) AS churned_delta,
    (
        coalesce(a.total_contract_value, 0) - coalesce(b.total_contract_value, 0)
    )::DECIMAL(30, 2) AS contract_value_delta,
    (coalesce(a.total_collected, 0) - coalesce(b.total_collected, 0))::DECIMAL(30, 2) AS collected_delta
FROM (FROM mart_2 EXCEPT FROM mart_1) a
FULL JOIN (FROM mart_1 EXCEPT FROM mart_2) b USING (calendar_month, plan_category, country)
WHERE calendar_month < '2026-01'
