-- Customers after adding the earliest edit of each unknown id.
WITH edits AS (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (change_id)
    FROM customer_changes
    ORDER BY ingested_at, change_id
)
SELECT *, if(customer_id IN (SELECT customer_id FROM edits), 'SKIPPED', 'UNTOUCHED') AS action
FROM raw_customers
UNION ALL
SELECT *, 'INSERTED'
FROM edits
ANTI JOIN raw_customers USING (customer_id)
