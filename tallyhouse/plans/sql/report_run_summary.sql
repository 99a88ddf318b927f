-- The second run in one row, but for its end time.
WITH ${runs 2026-01-01, 2027-01-01}
SELECT
    run_id,
    watermark_upper_bound AS run_started_at,
    status AS run_status,
    (SELECT count(*) FROM customer_state_2) AS raw_customers,
    (SELECT count(*) FROM plan_state_2) AS raw_plans,
    (SELECT count(*) FROM subscription_state_2) AS raw_subscriptions,
    (SELECT count(*) FROM payment_state_2) AS raw_transactions,
    clean_customers, clean_plans, clean_subscriptions, clean_transactions, dim_date,
    dim_customer AS dim_customer_total,
    dim_customer - clean_customers AS dim_customer_historical_versions,
    dim_plan, fact_subscription, fact_transaction,
    (SELECT count(*) FROM mart_2) AS datamart_records,
    dq_log - (SELECT count(*) FROM log_1) AS dq_issues_new_this_run,
    open_issues - dq_log + (SELECT count(*) FROM log_1) AS dq_issues_persisted_this_run,
    dq_log AS dq_issues_all_time
FROM summary_2
