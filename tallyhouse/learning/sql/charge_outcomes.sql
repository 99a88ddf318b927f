-- The charges from 2026 on, and whether they were declined.
SELECT tx_id, status = 'Failed' AS failed
FROM ${payment_details}
WHERE status != 'Refunded' AND year(tx_date) >= 2026
