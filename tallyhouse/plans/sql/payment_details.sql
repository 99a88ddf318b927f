-- Clean payments under their source ids, with their subscription's attributes.
SELECT source_tx_id AS tx_id, tx_date, status, t.amount, s.* EXCLUDE (amount)
FROM ${clean_transactions} t
JOIN ${subscription_details} s ON sub_id = source_sub_id
