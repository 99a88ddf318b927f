-- Each customer's month against the month before.
WITH compared AS (
    SELECT
        month_start,
        coalesce(revenue, 0) AS now,
        coalesce(lag(revenue) OVER w, 0) AS before,
        coalesce(max(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS has_paid
    FROM ${customer_months}
    WINDOW w AS (PARTITION BY customer_id ORDER BY month_start)
)
SELECT
    strftime(month_start, '%Y-%m') AS calendar_month,
    sum(before)::DECIMAL(22, 2) AS opening_revenue,
    sum(if(before = 0 AND NOT has_paid, now, 0))::DECIMAL(22, 2) AS new_revenue,
    sum(if(before = 0 AND has_paid, now, 0))::DECIMAL(22, 2) AS returned_revenue,
    sum(if(before > 0 AND now > before, now - before, 0))::DECIMAL(22, 2) AS expansion_revenue,
    sum(if(now > 0 AND now < before, before - now, 0))::DECIMAL(22, 2) AS contraction_revenue,
    sum(if(now = 0, before, 0))::DECIMAL(22, 2) AS churned_revenue,
    sum(now)::DECIMAL(22, 2) AS closing_revenue
FROM compared
GROUP BY ALL
