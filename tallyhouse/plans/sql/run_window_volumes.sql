-- The images in each logged run's window, and the run that made up for it.
SELECT
    run_id, status,
    count(*) FILTER (table_name = 'raw_customers') AS customer_rows,
    count(*) FILTER (table_name = 'raw_subscriptions') AS subscription_rows,
    count(*) FILTER (table_name = 'raw_transactions') AS transaction_rows,
    recovered_by
FROM (
    SELECT
        *,
        (
            SELECT min(c.run_id)
            FROM etl_runs c
            WHERE r.status != 'COMPLETED'
                AND c.status = 'COMPLETED'
                AND c.run_id > r.run_id
                AND c.watermark_lower_bound <= r.watermark_lower_bound
                AND c.watermark_upper_bound >= r.watermark_upper_bound
        ) AS recovered_by
    FROM etl_runs r
)
LEFT JOIN ${image_arrivals} ON ingested_at > watermark_lower_bound AND ingested_at <= watermark_upper_bound
GROUP BY run_id, status, recovered_by
