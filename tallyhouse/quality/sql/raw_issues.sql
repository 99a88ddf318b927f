-- The issues of all four raw tables.
SELECT 'raw_customers' AS table_name, *
FROM ${dq_customers}
UNION ALL
SELECT 'raw_plans', *
FROM ${dq_plans}
UNION ALL
SELECT 'raw_subscriptions', *
FROM ${dq_subscriptions}
UNION ALL
SELECT 'raw_transactions', *
FROM ${dq_transactions}
