-- Size, nulls and longest text of every exported column.
WITH cells AS (
    SELECT 'raw_customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT 'raw_plans' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_plans)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT 'raw_subscriptions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_subscriptions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT 'raw_transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name,
    ordinal_position::INT AS column_position,
    count(cells.table_name) AS row_count,
    count(cells.table_name) - count(cell) AS null_count,
    max(length(cell)) FILTER (data_type = 'VARCHAR')::INT AS max_length
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('raw_customers', 'raw_plans', 'raw_subscriptions', 'raw_transactions')
GROUP BY table_name, column_name, ordinal_position
