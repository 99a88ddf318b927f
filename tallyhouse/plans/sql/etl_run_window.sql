-- The window of the next run and the rows waiting in it.
WITH bounds AS (
    SELECT
        coalesce(
            max(if(status = 'COMPLETED', watermark_upper_bound, NULL)), '1900-01-01'
        ) AS watermark_lower_bound,
        TIMESTAMP '2026-07-01' AS watermark_upper_bound
    FROM etl_runs
),
names AS (
    SELECT unnest(['raw_customers', 'raw_plans', 'raw_subscriptions', 'raw_transactions']) AS table_name, *
    FROM bounds
)
SELECT
    n.*,
    count(DISTINCT record_id) AS state_rows,
    count(DISTINCT record_id) FILTER (
        n.table_name = 'raw_plans' OR ingested_at > watermark_lower_bound
    ) AS pending_rows
FROM names n
LEFT JOIN ${image_arrivals} i ON i.table_name = n.table_name AND ingested_at <= watermark_upper_bound
GROUP BY ALL
