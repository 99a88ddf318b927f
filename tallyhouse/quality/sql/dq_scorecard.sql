-- Rows, issues and accepted rows per table and month of arrival.
SELECT
    table_name,
    strftime(ingested_at, '%Y-%m') AS ingest_month,
    count(*) AS row_count,
    sum(issues)::BIGINT AS issue_count,
    count(*) FILTER (issues > 0) AS flagged_rows,
    count(*) FILTER (is_kept) AS accepted_rows,
    flagged_rows / row_count AS flagged_share
FROM ${record_fates}
GROUP BY table_name, ingest_month
