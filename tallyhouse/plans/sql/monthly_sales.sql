-- The mart over `terms` and their successful payments, `successes`.
SELECT
    strftime(month_start, '%Y-%m') AS calendar_month,
    plan_category, country,
    count(*) AS active_subscriptions,
    sum(is_new::INT)::BIGINT AS new_subscriptions,
    sum(is_churned::INT)::BIGINT AS churned_subscriptions,
    sum(amount)::DECIMAL(22, 2) AS total_contract_value,
    sum(collected)::DECIMAL(30, 2) AS total_collected
FROM (
    SELECT m.*, coalesce(sum(p.amount), 0) AS collected
    FROM ${term_months} m
    LEFT JOIN successes p ON p.sub_id = m.sub_id AND last_day(tx_date) = last_day(month_start)
    GROUP BY ALL
)
GROUP BY ALL
