-- What came in for each plan category in each of the first six months of 2026.
WITH grid AS (
    SELECT
        '2026-0' || month AS calendar_month,
        unnest(['Starter', 'Professional', 'Enterprise']) AS plan_category
    FROM range(1, 7) months(month)
),
paid AS (
    SELECT strftime(tx_date, '%Y-%m') AS calendar_month, plan_category, amount
    FROM ${payment_details}
    WHERE status = 'Success'
)
SELECT calendar_month, plan_category, coalesce(sum(amount), 0) AS actual_collected
FROM grid
LEFT JOIN paid USING (calendar_month, plan_category)
GROUP BY ALL
