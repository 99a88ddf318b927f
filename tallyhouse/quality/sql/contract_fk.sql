-- Missing parents with the rows and money that depend on them.
SELECT
    table_name, column_name,
    parent_id AS missing_id,
    count(*) AS row_count,
    min(id) AS first_record_id,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_sum
FROM ${parent_references}
WHERE NOT is_known
GROUP BY ALL
