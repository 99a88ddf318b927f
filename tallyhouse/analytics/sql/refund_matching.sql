-- Each refund with the last successful charge up to its day.
WITH payments AS ${payment_details},
matched AS (
    SELECT
        r.tx_id, r.sub_id, r.tx_date, r.amount,
        c.tx_id AS charge_tx_id,
        c.amount AS charge_amount,
        (r.tx_date - c.tx_date)::INT AS days_after_charge
    FROM (FROM payments WHERE status = 'Refunded') r
    ASOF LEFT JOIN (FROM payments WHERE status = 'Success') c ON r.sub_id = c.sub_id AND r.tx_date >= c.tx_date
)
SELECT
    *,
    CASE sign(sum(amount) OVER (PARTITION BY charge_tx_id ORDER BY tx_date) - charge_amount)
        WHEN -1 THEN 'PARTIAL'
        WHEN 0 THEN 'FULL'
        WHEN 1 THEN 'EXCESS'
        ELSE 'UNMATCHED'
    END AS outcome
FROM matched
