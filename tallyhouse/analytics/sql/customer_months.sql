-- Every customer with a subscription in every month of the data, with its recurring revenue; null if inactive.
WITH active AS (
    SELECT customer_id, month_start, sum(monthly_revenue) AS revenue
    FROM ${subscription_months}
    JOIN ${subscription_details} USING (sub_id)
    GROUP BY ALL
),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM active
)
SELECT customer_id, month_start, revenue
FROM (FROM (SELECT DISTINCT customer_id FROM active), months)
LEFT JOIN active USING (customer_id, month_start)
