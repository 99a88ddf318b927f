-- Active customers by month of first subscription.
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, month_start)::INT AS months_since,
    count(*) AS cohort_size,
    count(revenue) AS active_customers,
    count(revenue) / count(*) AS retention
FROM (
    SELECT *, min(month_start) FILTER (revenue IS NOT NULL) OVER (PARTITION BY customer_id) AS cohort
    FROM ${customer_months}
)
WHERE month_start >= cohort
GROUP BY ALL
