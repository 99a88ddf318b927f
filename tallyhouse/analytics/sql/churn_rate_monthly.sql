-- The monthly roll-forward of the subscription base.
SELECT
    strftime(month_start, '%Y-%m') AS calendar_month,
    m.plan_category, plan_type,
    count(*) FILTER (NOT is_new) AS opening_count,
    count(*) FILTER (is_new) AS new_count,
    count(*) FILTER (is_churned) AS churned_count,
    count(*) FILTER (NOT is_churned) AS closing_count,
    avg(is_churned::INT) FILTER (NOT is_new) AS churn_rate
FROM ${subscription_months} m
JOIN ${subscription_details} USING (sub_id)
GROUP BY ALL
