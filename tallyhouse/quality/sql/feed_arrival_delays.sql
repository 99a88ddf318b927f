-- Rows by the days from taking effect to arriving.
WITH dated AS (
    SELECT 'raw_customers' AS table_name, ingested_at, source_updated_at::DATE AS effective
    FROM raw_customers
    UNION ALL
    SELECT 'raw_plans', ingested_at, source_updated_at::DATE
    FROM raw_plans
    UNION ALL
    SELECT 'raw_subscriptions', ingested_at, source_updated_at::DATE
    FROM raw_subscriptions
    UNION ALL
    SELECT 'raw_transactions', ingested_at, if(year(tx_date) BETWEEN 2020 AND 2030, tx_date, NULL)
    FROM raw_transactions
)
SELECT
    table_name,
    strftime(ingested_at, '%Y-%m') AS ingest_month,
    count(*) - count(delay) AS undated,
    count(*) FILTER (delay < 0) AS ahead_of_time,
    count(*) FILTER (delay IN (0, 1)) AS by_next_day,
    count(*) FILTER (delay > 1 AND delay <= 7) AS within_week,
    count(*) FILTER (delay > 7 AND delay <= 31) AS within_month,
    count(*) FILTER (delay > 31) AS later,
    max(delay)::INT AS max_days
FROM (SELECT *, ingested_at::DATE - effective AS delay FROM dated)
GROUP BY ALL
