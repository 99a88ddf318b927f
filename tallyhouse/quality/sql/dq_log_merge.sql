-- The issue log after two runs.
WITH ${runs 2026-01-01, 2027-01-01}
SELECT run_id, last_seen_run_id, table_name, record_id, issue_type, detail_key, detail, detected_at
FROM log_2
