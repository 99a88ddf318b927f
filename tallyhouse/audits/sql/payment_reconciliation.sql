-- What became of each successful raw payment.
SELECT
    coalesce(strftime(tx_date, '%Y-%m'), 'unknown') AS tx_month,
    CASE
        WHEN is_kept THEN if(month_start IS NULL, 'BEYOND_CAP', 'IN_MART')
        WHEN other_issues > 0 THEN 'INVALID'
        WHEN issues > 0 THEN 'DUPLICATE'
        ELSE 'SILENT'
    END AS outcome,
    count(*) AS payment_count,
    coalesce(sum(t.amount), 0)::DECIMAL(22, 2) AS amount_sum
FROM raw_transactions t
JOIN ${record_fates} ON table_name = 'raw_transactions' AND record_id = tx_id
LEFT JOIN ${subscription_months} m ON m.sub_id = t.sub_id AND month_start = date_trunc('month', tx_date)
WHERE status = 'Success'
GROUP BY ALL
