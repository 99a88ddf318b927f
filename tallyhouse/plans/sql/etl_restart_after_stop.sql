-- A stopped run between two others leaves the tables of the first, and the third does what a second would have.
WITH ${runs 2026-01-01, 2027-01-01}
SELECT
    run_id, status, watermark_lower_bound, watermark_upper_bound, has_ended, clean_transactions, dim_customer,
    fact_subscription, dq_log, total_collected
FROM (
    FROM summary_1
    UNION ALL
    SELECT
        * REPLACE (
            2 AS run_id,
            'RUNNING' AS status,
            watermark_upper_bound AS watermark_lower_bound,
            TIMESTAMP '2026-04-01' AS watermark_upper_bound,
            false AS has_ended
        )
    FROM summary_1
    UNION ALL
    SELECT * REPLACE (3 AS run_id)
    FROM summary_2
)
