-- New and persisting issues of the second run.
SELECT
    table_name, issue_type,
    count(*) FILTER (run_id = 2) AS new_count,
    count(*) FILTER (run_id = 1) AS persisted_count,
    new_count + persisted_count AS total_count
FROM ${dq_log_merge}
WHERE last_seen_run_id = 2
GROUP BY 1, 2
ORDER BY 1, 2
