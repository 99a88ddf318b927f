-- Renewals by year and by the categories that they connect.
WITH s AS (
    SELECT *, list_position(['Starter', 'Professional', 'Enterprise'], plan_category) AS tier
    FROM ${subscription_details}
)
SELECT
    year(n.start_date)::INT AS move_year,
    p.plan_category AS from_category,
    n.plan_category AS to_category,
    CASE WHEN n.tier > p.tier THEN 'UPGRADE' WHEN n.tier < p.tier THEN 'DOWNGRADE' ELSE 'SAME' END AS direction,
    count(*) AS move_count,
    count(*) FILTER (n.plan_id = p.plan_id) AS same_plan_count,
    sum(n.monthly_revenue - p.monthly_revenue)::DECIMAL(22, 2) AS revenue_change
FROM ${renewals}
JOIN s n USING (sub_id)
JOIN s p ON p.sub_id = predecessor_id
GROUP BY ALL
