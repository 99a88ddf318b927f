-- Active subscriptions on every day.
WITH s AS ${subscription_details},
days AS (
    SELECT
        unnest(
            generate_series(min(start_date), max(greatest(start_date, end_date)), INTERVAL 1 DAY)
        )::DATE AS full_date
    FROM s
)
SELECT
    full_date, c.plan_category,
    count(sub_id) AS active_count,
    count(*) FILTER (start_date = full_date) AS started_count,
    count(*) FILTER (end_date = full_date) AS ended_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS contract_value
FROM days
CROSS JOIN (SELECT DISTINCT plan_category FROM s) c
LEFT JOIN s
    ON s.plan_category = c.plan_category
    AND full_date BETWEEN start_date AND coalesce(end_date, '9999-12-31')
GROUP BY ALL
