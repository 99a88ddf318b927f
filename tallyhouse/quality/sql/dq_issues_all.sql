-- The issues of all raw tables under the names that the log gives them.
SELECT 'raw.' || table_name AS table_name, record_id, issue_type, detail_key, detail
FROM ${raw_issues}
