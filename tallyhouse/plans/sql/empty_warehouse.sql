-- Common table expressions for the tables before run 1.
stamps AS (SELECT NULL::TIMESTAMP AS created_at, NULL::TIMESTAMP AS updated_at WHERE false),
verdict_0 AS (SELECT TIMESTAMP '1900-01-01' AS loaded_until, 0 AS calendar_days),
customers_0 AS (FROM ${clean_customers}, stamps),
plans_0 AS (FROM ${clean_plans}, stamps),
subscriptions_0 AS (FROM ${clean_subscriptions}, stamps),
payments_0 AS (FROM ${clean_transactions}, stamps),
plan_dimension_0 AS (SELECT * EXCLUDE (source_updated_at) FROM plans_0),
versions_0 AS (
    SELECT *, signup_date AS valid_from, signup_date AS valid_to, true AS is_current
    FROM customers_0
),
subscription_facts_0 AS (FROM ${fact_subscription} WHERE false),
payment_facts_0 AS (FROM ${fact_transaction}, stamps),
log_0 AS (
    SELECT *, 0::BIGINT AS run_id, 0::BIGINT AS last_seen_run_id, NULL::TIMESTAMP AS detected_at
    FROM ${raw_issues}
    WHERE false
)
