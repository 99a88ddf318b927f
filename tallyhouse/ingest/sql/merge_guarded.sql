-- Payments after upserting their latest edits where a business value differs.
WITH edits AS (
    SELECT DISTINCT ON (tx_id) * EXCLUDE (change_id)
    FROM transaction_changes
    ORDER BY ingested_at DESC, change_id DESC
),
written AS (
    SELECT *, if(tx_id IN (SELECT tx_id FROM raw_transactions), 'UPDATED', 'INSERTED') AS action
    FROM edits
    SEMI JOIN (
        SELECT * EXCLUDE (ingested_at)
        FROM edits
        EXCEPT
        SELECT * EXCLUDE (ingested_at)
        FROM raw_transactions
    )
        USING (tx_id)
)
FROM written
UNION ALL
SELECT *, if(tx_id IN (SELECT tx_id FROM edits), 'UNCHANGED', 'UNTOUCHED')
FROM raw_transactions
ANTI JOIN written USING (tx_id)
