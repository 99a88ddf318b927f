-- Successful clean payments of at least ten times the agreed price.
SELECT
    tx_id, sub_id, tx_date, p.amount,
    s.amount AS agreed_amount,
    p.amount::DOUBLE / s.amount::DOUBLE AS multiple
FROM ${payment_details} p
JOIN ${subscription_details} s USING (sub_id)
WHERE status = 'Success' AND p.amount >= 10 * s.amount
