-- Common table expressions for run $n, which follows run $p. A table's `next_` form is what the run
-- would publish; its plain form is what readers see afterwards.
customer_state_$n AS MATERIALIZED (
    SELECT DISTINCT ON (customer_id) *
    FROM (FROM raw_customers UNION ALL BY NAME FROM customer_changes)
    WHERE ingested_at <= $clock
    ORDER BY ingested_at DESC, change_id DESC NULLS LAST
),
plan_state_$n AS MATERIALIZED (
    SELECT DISTINCT ON (plan_id) *
    FROM (FROM raw_plans UNION ALL BY NAME FROM plan_changes)
    WHERE ingested_at <= $clock
    ORDER BY ingested_at DESC, change_id DESC NULLS LAST
),
subscription_state_$n AS MATERIALIZED (
    SELECT DISTINCT ON (sub_id) *
    FROM (FROM raw_subscriptions UNION ALL BY NAME FROM subscription_changes)
    WHERE ingested_at <= $clock
    ORDER BY ingested_at DESC, change_id DESC NULLS LAST
),
payment_state_$n AS MATERIALIZED (
    SELECT DISTINCT ON (tx_id) *
    FROM (FROM raw_transactions UNION ALL BY NAME FROM transaction_changes)
    WHERE ingested_at <= $clock
    ORDER BY ingested_at DESC, change_id DESC NULLS LAST
),
next_customers_$n AS MATERIALIZED (
    WITH raw_customers AS (FROM customer_state_$n WHERE ingested_at > (SELECT loaded_until FROM verdict_$p)),
    written AS (
        SELECT i.*, coalesce(o.created_at, $clock) AS created_at, $clock AS updated_at
        FROM ${clean_customers} i
        LEFT JOIN customers_$p o USING (source_customer_id)
        WHERE (
            upper(replace(i.company_name, 'ß', 'ss')),
            upper(replace(i.country, 'ß', 'ss')),
            i.industry, i.signup_date, i.source_updated_at
        )
            IS DISTINCT FROM (
                upper(replace(o.company_name, 'ß', 'ss')),
                upper(replace(o.country, 'ß', 'ss')),
                o.industry, o.signup_date, o.source_updated_at
            )
    )
    FROM written
    UNION ALL BY NAME
    FROM customers_$p
    ANTI JOIN written USING (source_customer_id)
),
next_plans_$n AS MATERIALIZED (
    WITH raw_plans AS (FROM plan_state_$n),
    written AS (
        SELECT i.*, coalesce(o.created_at, $clock) AS created_at, $clock AS updated_at
        FROM (FROM ${clean_plans} EXCEPT SELECT * EXCLUDE (created_at, updated_at) FROM plans_$p) i
        LEFT JOIN plans_$p o USING (source_plan_id)
    )
    FROM written
    UNION ALL BY NAME
    FROM plans_$p
    ANTI JOIN written USING (source_plan_id)
),
next_subscriptions_$n AS MATERIALIZED (
    WITH raw_subscriptions AS (
        FROM subscription_state_$n
        WHERE ingested_at > (SELECT loaded_until FROM verdict_$p)
    ),
    customers AS (FROM next_customers_$n),
    plans AS (FROM next_plans_$n),
    written AS (
        SELECT i.*, coalesce(o.created_at, $clock) AS created_at, $clock AS updated_at
        FROM (
            FROM ${accepted_subscriptions}
            EXCEPT
            SELECT * EXCLUDE (created_at, updated_at)
            FROM subscriptions_$p
        ) i
        LEFT JOIN subscriptions_$p o USING (source_sub_id)
    )
    FROM written
    UNION ALL BY NAME
    FROM subscriptions_$p
    ANTI JOIN written USING (source_sub_id)
),
next_payments_$n AS MATERIALIZED (
    WITH raw_transactions AS (FROM payment_state_$n WHERE ingested_at > (SELECT loaded_until FROM verdict_$p)),
    subscriptions AS (FROM next_subscriptions_$n),
    written AS (
        SELECT i.*, coalesce(o.created_at, $clock) AS created_at, $clock AS updated_at
        FROM (FROM ${accepted_payments} EXCEPT SELECT * EXCLUDE (created_at, updated_at) FROM payments_$p) i
        LEFT JOIN payments_$p o USING (source_tx_id)
    )
    FROM written
    UNION ALL BY NAME
    FROM payments_$p
    ANTI JOIN written USING (source_tx_id)
),
next_plan_dimension_$n AS MATERIALIZED (
    WITH written AS (
        SELECT i.*, coalesce(o.created_at, $clock) AS created_at, $clock AS updated_at
        FROM (
            SELECT * EXCLUDE (source_updated_at, created_at, updated_at)
            FROM next_plans_$n
            EXCEPT
            SELECT * EXCLUDE (created_at, updated_at)
            FROM plan_dimension_$p
        ) i
        LEFT JOIN plan_dimension_$p o USING (source_plan_id)
    )
    FROM written
    UNION ALL BY NAME
    FROM plan_dimension_$p
    ANTI JOIN written USING (source_plan_id)
),
next_versions_$n AS MATERIALIZED (
    WITH opened AS (
        SELECT
            c.* REPLACE ($clock AS created_at, $clock AS updated_at),
            if(v.is_current, c.source_updated_at::DATE, c.signup_date) AS valid_from,
            DATE '9999-12-31' AS valid_to,
            true AS is_current
        FROM next_customers_$n c
        LEFT JOIN (FROM versions_$p WHERE is_current) v USING (source_customer_id)
        WHERE (upper(replace(c.company_name, 'ß', 'ss')), upper(replace(c.country, 'ß', 'ss')), c.industry)
            IS DISTINCT FROM (
                upper(replace(v.company_name, 'ß', 'ss')), upper(replace(v.country, 'ß', 'ss')), v.industry
            )
    )
    FROM opened
    UNION ALL BY NAME
    SELECT
        v.* REPLACE (
            coalesce(o.valid_from - 1, v.valid_to) AS valid_to,
            v.is_current AND o.valid_from IS NULL AS is_current,
            coalesce(o.updated_at, v.updated_at) AS updated_at
        )
    FROM versions_$p v
    LEFT JOIN opened o ON o.source_customer_id = v.source_customer_id AND v.is_current
),
next_subscription_facts_$n AS MATERIALIZED (
    WITH subscriptions AS (FROM next_subscriptions_$n),
    payments AS (FROM next_payments_$n),
    versions AS (FROM next_versions_$n),
    written AS ${pinned_subscriptions}
    FROM written
    UNION ALL BY NAME
    FROM subscription_facts_$p
    ANTI JOIN written USING (sub_id)
),
next_payment_facts_$n AS MATERIALIZED (
    WITH payments AS (FROM next_payments_$n),
    subscription_facts AS (FROM next_subscription_facts_$n),
    written AS (
        SELECT i.*, coalesce(o.created_at, $clock) AS created_at, $clock AS updated_at
        FROM (FROM ${keyed_payments} EXCEPT SELECT * EXCLUDE (created_at, updated_at) FROM payment_facts_$p) i
        LEFT JOIN payment_facts_$p o USING (tx_id)
    )
    FROM written
    UNION ALL BY NAME
    FROM payment_facts_$p
    ANTI JOIN written USING (tx_id)
),
next_log_$n AS MATERIALIZED (
    WITH raw_customers AS (FROM customer_state_$n),
    raw_plans AS (FROM plan_state_$n),
    raw_subscriptions AS (FROM subscription_state_$n),
    raw_transactions AS (FROM payment_state_$n),
    subscriptions AS (FROM next_subscriptions_$n),
    payments AS (FROM next_payments_$n),
    subscription_facts AS (FROM next_subscription_facts_$n),
    payment_facts AS (FROM next_payment_facts_$n),
    found AS (
        SELECT * REPLACE ('raw.' || table_name AS table_name)
        FROM ${raw_issues}
        UNION ALL
        FROM ${fact_findings}
    )
    SELECT
        table_name, record_id, issue_type, detail_key,
        arg_max(detail, last_seen_run_id) AS detail,
        min(run_id) AS run_id,
        max(last_seen_run_id) AS last_seen_run_id,
        min(detected_at) AS detected_at
    FROM (
        FROM log_$p
        UNION ALL BY NAME
        SELECT *, $n AS run_id, $n AS last_seen_run_id, $clock AS detected_at
        FROM found
    )
    GROUP BY ALL
),
verdict_$n AS MATERIALIZED (
    SELECT
        b.bad_versions,
        b.bad_versions = 0 AS completed,
        v.loaded_until AS lower_bound,
        if(b.bad_versions = 0, $clock, v.loaded_until) AS loaded_until,
        if(b.bad_versions = 0, DATE '2031-01-01' - DATE '2020-01-01', v.calendar_days) AS calendar_days
    FROM verdict_$p v, (SELECT count(*) AS bad_versions FROM next_versions_$n WHERE valid_to < valid_from) b
),
completed_$n AS (SELECT 1 FROM verdict_$n WHERE completed),
customers_$n AS MATERIALIZED (
    FROM next_customers_$n
    WHERE EXISTS (FROM completed_$n)
    UNION ALL BY NAME
    FROM customers_$p
    WHERE NOT EXISTS (FROM completed_$n)
),
plans_$n AS MATERIALIZED (
    FROM next_plans_$n
    WHERE EXISTS (FROM completed_$n)
    UNION ALL BY NAME
    FROM plans_$p
    WHERE NOT EXISTS (FROM completed_$n)
),
subscriptions_$n AS MATERIALIZED (
    FROM next_subscriptions_$n
    WHERE EXISTS (FROM completed_$n)
    UNION ALL BY NAME
    FROM subscriptions_$p
    WHERE NOT EXISTS (FROM completed_$n)
),
payments_$n AS MATERIALIZED (
    FROM next_payments_$n
    WHERE EXISTS (FROM completed_$n)
    UNION ALL BY NAME
    FROM payments_$p
    WHERE NOT EXISTS (FROM completed_$n)
),
plan_dimension_$n AS MATERIALIZED (
    FROM next_plan_dimension_$n
    WHERE EXISTS (FROM completed_$n)
    UNION ALL BY NAME
    FROM plan_dimension_$p
    WHERE NOT EXISTS (FROM completed_$n)
),
versions_$n AS MATERIALIZED (
    FROM next_versions_$n
    WHERE EXISTS (FROM completed_$n)
    UNION ALL BY NAME
    FROM versions_$p
    WHERE NOT EXISTS (FROM completed_$n)
),
subscription_facts_$n AS MATERIALIZED (
    FROM next_subscription_facts_$n
    WHERE EXISTS (FROM completed_$n)
    UNION ALL BY NAME
    FROM subscription_facts_$p
    WHERE NOT EXISTS (FROM completed_$n)
),
payment_facts_$n AS MATERIALIZED (
    FROM next_payment_facts_$n
    WHERE EXISTS (FROM completed_$n)
    UNION ALL BY NAME
    FROM payment_facts_$p
    WHERE NOT EXISTS (FROM completed_$n)
),
log_$n AS MATERIALIZED (
    FROM next_log_$n
    WHERE EXISTS (FROM completed_$n)
    UNION ALL BY NAME
    FROM log_$p
    WHERE NOT EXISTS (FROM completed_$n)
),
mart_$n AS MATERIALIZED (
    WITH terms AS (
        SELECT
            sub_id,
            category AS plan_category,
            country, amount,
            strptime(start_date_key::VARCHAR, '%Y%m%d')::DATE AS start_date,
            strptime(end_date_key::VARCHAR, '%Y%m%d')::DATE AS end_date
        FROM subscription_facts_$n f
        JOIN plan_dimension_$n USING (source_plan_id)
        JOIN versions_$n v ON v.source_customer_id = f.source_customer_id AND valid_from = customer_valid_from
    ),
    successes AS (
        SELECT sub_id, amount, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS tx_date
        FROM payment_facts_$n
        WHERE is_success
    )
    FROM ${monthly_sales}
),
summary_$n AS (
    SELECT
        $n::BIGINT AS run_id,
        if(completed, 'COMPLETED', 'RUNNING') AS status,
        lower_bound AS watermark_lower_bound,
        $clock AS watermark_upper_bound,
        completed AS has_ended,
        bad_versions,
        calendar_days AS dim_date,
        (SELECT count(*) FROM customers_$n) AS clean_customers,
        (SELECT count(*) FROM plans_$n) AS clean_plans,
        (SELECT count(*) FROM subscriptions_$n) AS clean_subscriptions,
        (SELECT count(*) FROM payments_$n) AS clean_transactions,
        (SELECT count(*) FROM versions_$n) AS dim_customer,
        (SELECT count(*) FROM plan_dimension_$n) AS dim_plan,
        (SELECT count(*) FROM subscription_facts_$n) AS fact_subscription,
        (SELECT count(*) FROM payment_facts_$n) AS fact_transaction,
        (SELECT count(*) FROM log_$n) AS dq_log,
        (SELECT count(*) FROM log_$n WHERE last_seen_run_id = $n) AS open_issues,
        (SELECT coalesce(sum(active_subscriptions), 0)::BIGINT FROM mart_$n) AS active_subscriptions,
        (SELECT coalesce(sum(total_collected), 0)::DECIMAL(30, 2) FROM mart_$n) AS total_collected
    FROM verdict_$n
),
writes_$n AS (
    SELECT
        $n::BIGINT AS run_id,
        'dim_date' AS table_name,
        (SELECT calendar_days FROM verdict_$n) - calendar_days AS written
    FROM verdict_$p
    UNION ALL
    SELECT $n, 'clean_customers', count(*)
    FROM (FROM customers_$n EXCEPT FROM customers_$p)
    UNION ALL
    SELECT $n, 'clean_plans', count(*)
    FROM (FROM plans_$n EXCEPT FROM plans_$p)
    UNION ALL
    SELECT $n, 'clean_subscriptions', count(*)
    FROM (FROM subscriptions_$n EXCEPT FROM subscriptions_$p)
    UNION ALL
    SELECT $n, 'clean_transactions', count(*)
    FROM (FROM payments_$n EXCEPT FROM payments_$p)
    UNION ALL
    SELECT $n, 'dim_plan', count(*)
    FROM (FROM plan_dimension_$n EXCEPT FROM plan_dimension_$p)
    UNION ALL
    SELECT $n, 'dim_customer', count(*)
    FROM (FROM versions_$n EXCEPT FROM versions_$p)
    UNION ALL
    SELECT $n, 'fact_subscription', count(*)
    FROM (FROM subscription_facts_$n EXCEPT FROM subscription_facts_$p)
    UNION ALL
    SELECT $n, 'fact_transaction', count(*)
    FROM (FROM payment_facts_$n EXCEPT FROM payment_facts_$p)
    UNION ALL
    SELECT $n, 'dq_log', count(*)
    FROM (FROM log_$n EXCEPT FROM log_$p)
)
