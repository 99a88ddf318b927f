-- The subscriptions of duplicate customers and plans, judged with the kept ones as their parents.
WITH customers AS ${clean_customers},
plans AS ${clean_plans},
already_clean AS ${accepted_subscriptions},
kept_customers AS (
    SELECT customer_id, source_customer_id AS kept_customer
    FROM raw_customers r
    JOIN customers c
        ON upper(replace(r.company_name, 'ß', 'ss')) = upper(replace(c.company_name, 'ß', 'ss'))
        AND upper(replace(r.country, 'ß', 'ss')) = upper(replace(c.country, 'ß', 'ss'))
        AND r.signup_date = c.signup_date
    WHERE r.industry IS NOT NULL AND customer_id <> source_customer_id
),
kept_plans AS (
    SELECT plan_id, source_plan_id AS kept_plan
    FROM raw_plans r
    JOIN plans p
        ON upper(replace(r.plan_name, 'ß', 'ss')) = upper(replace(p.plan_name, 'ß', 'ss')) AND r.plan_type = p.plan_type
    WHERE r.base_price > 0
        AND r.billing_cycle_months >= 1
        AND list_contains(['Starter', 'Professional', 'Enterprise'], r.category)
        AND plan_id <> source_plan_id
),
moved AS (
    SELECT
        sub_id, start_date, end_date, amount,
        coalesce(kept_customer, customer_id) AS source_customer_id,
        coalesce(kept_plan, plan_id) AS source_plan_id
    FROM raw_subscriptions
    LEFT JOIN kept_customers USING (customer_id)
    LEFT JOIN kept_plans USING (plan_id)
    WHERE coalesce(kept_customer, kept_plan) IS NOT NULL
),
valid AS (
    SELECT moved.*
    FROM moved
    JOIN customers USING (source_customer_id)
    JOIN plans USING (source_plan_id)
    WHERE amount > 0
        AND start_date >= signup_date
        AND coalesce(end_date, start_date) BETWEEN start_date AND '2030-12-31'
),
subscriptions AS (
    SELECT DISTINCT ON (source_customer_id, source_plan_id, start_date) sub_id AS source_sub_id, start_date, end_date
    FROM valid
    ANTI JOIN already_clean USING (source_customer_id, source_plan_id, start_date)
    ORDER BY sub_id
),
payments AS ${accepted_payments}
SELECT
    sub_id,
    source_customer_id AS customer_id,
    source_plan_id AS plan_id,
    CASE
        WHEN sub_id IN (SELECT source_sub_id FROM subscriptions) THEN 'RECOVERED'
        WHEN sub_id IN (SELECT sub_id FROM valid) THEN 'DUPLICATE'
        ELSE 'INVALID'
    END AS outcome,
    (SELECT count(*) FROM payments WHERE source_sub_id = sub_id) AS payment_count,
    (
        SELECT coalesce(sum(p.amount), 0) FROM payments p WHERE source_sub_id = sub_id AND status = 'Success'
    )::DECIMAL(22, 2) AS collected
FROM moved
