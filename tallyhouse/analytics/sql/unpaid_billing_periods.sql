-- Billing periods that ended by 2026-06-30 without a successful payment.
WITH periods AS (
    SELECT
        sub_id, amount,
        (start_date + to_months((k * billing_cycle_months)::INT))::DATE AS period_start,
        (start_date + to_months(((k + 1) * billing_cycle_months)::INT))::DATE - 1 AS period_end
    FROM (FROM ${subscription_details}, range(132) steps(k) WHERE (k + 1) * billing_cycle_months <= 132)
    WHERE period_end <= '2026-06-30' AND period_start <= coalesce(end_date, period_start)
)
SELECT
    sub_id, period_start, period_end, periods.amount,
    count(*) FILTER (status = 'Failed') AS failed_attempts,
    (DATE '2026-06-30' - period_start)::INT AS days_overdue
FROM periods
LEFT JOIN ${clean_transactions} ON source_sub_id = sub_id AND tx_date BETWEEN period_start AND period_end
GROUP BY ALL
HAVING count(*) FILTER (status = 'Success') = 0
