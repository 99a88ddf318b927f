-- Successful payments per subscription and month.
SELECT p.*, m.sub_id IS NOT NULL AS in_mart
FROM (
    SELECT
        sub_id,
        date_trunc('month', tx_date)::DATE AS month_start,
        count(*) AS payment_count,
        sum(amount)::DECIMAL(22, 2) AS monthly_payments
    FROM ${payment_details}
    WHERE status = 'Success'
    GROUP BY ALL
) p
LEFT JOIN ${subscription_months} m USING (sub_id, month_start)
