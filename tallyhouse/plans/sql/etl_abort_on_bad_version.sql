-- Three runs, any of which a back-dated customer change may void.
WITH ${runs 2026-01-01, 2026-05-15, 2027-01-01}
SELECT
    run_id, status, watermark_lower_bound, watermark_upper_bound, bad_versions, clean_customers, dim_customer,
    fact_transaction, dq_log, total_collected
FROM (FROM summary_1 UNION ALL FROM summary_2 UNION ALL FROM summary_3)
