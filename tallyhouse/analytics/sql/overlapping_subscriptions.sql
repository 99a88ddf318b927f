-- Subscriptions that begin while others of the same customer and plan still run.
WITH s AS (SELECT *, coalesce(end_date, '9999-12-31') AS until FROM ${subscription_details})
SELECT n.sub_id, customer_id, plan_id, n.start_date, count(*) AS running_count, max(o.until) AS covered_until
FROM s n
JOIN s o USING (customer_id, plan_id)
WHERE o.start_date < n.start_date AND o.until >= n.start_date
GROUP BY ALL
