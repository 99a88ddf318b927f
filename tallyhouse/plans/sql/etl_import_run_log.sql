-- What is wrong with each logged run, and whether a default and a strict import keep it.
WITH placed AS (
    SELECT *, coalesce(
        (SELECT max(e.watermark_upper_bound) FROM etl_runs e WHERE e.status = 'COMPLETED' AND e.run_id < r.run_id),
        TIMESTAMP '1900-01-01'
    ) AS expected_lower_bound
    FROM etl_runs r
),
judged AS (
    SELECT run_id, status, expected_lower_bound,
        CASE
            WHEN status NOT IN ('RUNNING', 'COMPLETED', 'FAILED') THEN 'UNKNOWN_STATUS'
            WHEN status = 'RUNNING' AND run_id < max(run_id) OVER () THEN 'STALE'
            WHEN status <> 'COMPLETED' THEN 'OK'
            WHEN (watermark_lower_bound <= watermark_upper_bound) IS NOT TRUE THEN 'BAD_WINDOW'
            WHEN watermark_lower_bound > expected_lower_bound THEN 'GAP'
            WHEN watermark_lower_bound < expected_lower_bound THEN 'OVERLAP'
            ELSE 'OK'
        END AS finding
    FROM placed
)
SELECT *, true AS in_default_store, bool_and(finding <> 'UNKNOWN_STATUS') OVER () AS in_strict_store
FROM judged
