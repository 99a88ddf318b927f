-- Rows and money in every table after a first load.
SELECT 'clean.clean_customers' AS table_name, count(*) AS row_count, NULL::DECIMAL(30, 2) AS amount_sum
FROM ${clean_customers}
UNION ALL
SELECT 'dimensional.dim_customer', count(*), NULL
FROM ${clean_customers}
UNION ALL
SELECT unnest(['clean.clean_plans', 'dimensional.dim_plan']), count(*), sum(base_price)::DECIMAL(30, 2)
FROM ${clean_plans}
UNION ALL
SELECT 'clean.clean_subscriptions', count(*), sum(amount)::DECIMAL(30, 2)
FROM ${clean_subscriptions}
UNION ALL
SELECT 'clean.clean_transactions', count(*), sum(amount)::DECIMAL(30, 2)
FROM ${clean_transactions}
UNION ALL
SELECT 'dimensional.dim_date', DATE '2031-01-01' - DATE '2020-01-01', NULL
UNION ALL
SELECT 'dimensional.fact_subscription', count(*), sum(amount)::DECIMAL(30, 2)
FROM ${fact_subscription}
UNION ALL
SELECT 'dimensional.fact_transaction', count(*), sum(amount)::DECIMAL(30, 2)
FROM ${fact_transaction}
UNION ALL
SELECT 'etl.dq_log', count(*), NULL
FROM ${raw_issues}
UNION ALL
SELECT 'mart.dm_sales_performance', count(*), sum(total_collected)::DECIMAL(30, 2)
FROM ${dm_sales_performance}
