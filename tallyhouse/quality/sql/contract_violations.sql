-- Raw rows that would break each constraint. A column's name gives the checked column and the kind.
-- A row without an id, which is never counted, keeps the constraints of an empty table in the result.
WITH customers AS (
    SELECT
        customer_id AS id,
        COLUMNS('^(company_name|country|industry|signup_date)$') IS NULL AS '\1 NOT_NULL',
        length(COLUMNS('^(company_name|country|industry)$')) > 100 AS '\1 LENGTH'
    FROM (FROM raw_customers UNION ALL BY NAME SELECT NULL AS ingested_at)
),
plans AS (
    SELECT
        plan_id AS id,
        COLUMNS('^(plan_name|plan_type|billing_cycle_months|category|base_price)$') IS NULL AS '\1 NOT_NULL',
        length(plan_name) > 100 AS "plan_name LENGTH",
        length(COLUMNS('^(plan_type|category)$')) > 50 AS '\1 LENGTH',
        plan_type NOT IN ('Monthly', 'Annual') AS "plan_type DOMAIN",
        category NOT IN ('Starter', 'Professional', 'Enterprise') AS "category DOMAIN",
        COLUMNS('^(billing_cycle_months|base_price)$') <= 0 AS '\1 POSITIVE'
    FROM (FROM raw_plans UNION ALL BY NAME SELECT NULL AS ingested_at)
),
subscriptions AS (
    SELECT
        sub_id AS id,
        COLUMNS('^(customer_id|plan_id|start_date|amount)$') IS NULL AS '\1 NOT_NULL',
        end_date < start_date AS "end_date RANGE"
    FROM (FROM raw_subscriptions UNION ALL BY NAME SELECT NULL AS ingested_at)
),
payments AS (
    SELECT
        tx_id AS id,
        COLUMNS('^(sub_id|tx_date|status|amount)$') IS NULL AS '\1 NOT_NULL',
        length(status) > 100 AS "status LENGTH",
        status NOT IN ('Success', 'Failed', 'Refunded') AS "status DOMAIN"
    FROM (FROM raw_transactions UNION ALL BY NAME SELECT NULL AS ingested_at)
),
checks AS (
    SELECT 'raw_customers' AS table_name, *
    FROM customers
    UNPIVOT INCLUDE NULLS (broken FOR name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL
    SELECT 'raw_plans', *
    FROM plans
    UNPIVOT INCLUDE NULLS (broken FOR name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL
    SELECT 'raw_subscriptions', *
    FROM subscriptions
    UNPIVOT INCLUDE NULLS (broken FOR name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL
    SELECT 'raw_transactions', *
    FROM payments
    UNPIVOT INCLUDE NULLS (broken FOR name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT
    table_name,
    split_part(name, ' ', 1) AS column_name,
    split_part(name, ' ', 2) AS kind,
    count(id) FILTER (broken) AS violations,
    min(id) FILTER (broken) AS first_record_id
FROM checks
GROUP BY ALL
