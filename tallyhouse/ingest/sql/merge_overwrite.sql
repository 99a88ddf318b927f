-- Subscriptions after their latest edits have replaced them.
WITH edits AS (
    SELECT DISTINCT ON (sub_id) * EXCLUDE (change_id)
    FROM subscription_changes
    ORDER BY ingested_at DESC, change_id DESC
)
SELECT *, if(sub_id IN (SELECT sub_id FROM raw_subscriptions), 'REPLACED', 'INSERTED') AS action
FROM edits
UNION ALL
SELECT *, 'UNTOUCHED'
FROM raw_subscriptions
ANTI JOIN edits USING (sub_id)
