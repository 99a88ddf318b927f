-- Subscription ids that the edits hold more than once.
SELECT
    sub_id,
    count(*) AS source_rows,
    count(DISTINCT change_id) AS distinct_changes,
    count(DISTINCT (customer_id, plan_id, start_date, end_date, amount)) AS distinct_values,
    sub_id IN (SELECT sub_id FROM raw_subscriptions) AS in_target
FROM subscription_changes
GROUP BY sub_id
HAVING count(*) > 1
