-- The subscriptions that are live on 2025-01-01, and whether they end within 180 days.
SELECT sub_id, coalesce(end_date <= DATE '2025-01-01' + 180, false) AS churned
FROM ${subscription_details}
WHERE start_date <= DATE '2025-01-01' AND coalesce(end_date > DATE '2025-01-01', true)
