-- The first success within 30 days of each failure.
WITH p AS ${payment_details}
SELECT DISTINCT ON (f.tx_id)
    f.tx_id, f.sub_id, f.tx_date,
    s.tx_id AS recovery_tx_id,
    (s.tx_date - f.tx_date)::INT AS days_to_recover,
    s.amount AS recovered_amount
FROM p f
LEFT JOIN p s ON s.sub_id = f.sub_id AND s.status = 'Success' AND s.tx_date BETWEEN f.tx_date AND f.tx_date + 30
WHERE f.status = 'Failed'
ORDER BY s.tx_date
