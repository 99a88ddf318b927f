-- Failure and refund rates.
SELECT
    strftime(tx_date, '%Y-%m') AS calendar_month,
    country, plan_type,
    count(*) FILTER (status = 'Success') AS success_count,
    count(*) FILTER (status = 'Failed') AS failed_count,
    count(*) FILTER (status = 'Refunded') AS refunded_count,
    failed_count / nullif(success_count + failed_count, 0) AS failure_rate,
    sum(if(status = 'Refunded', amount, 0))::DOUBLE / nullif(
        sum(if(status = 'Success', amount, 0)), 0
    )::DOUBLE AS refund_rate
FROM ${payment_details}
GROUP BY 1, 2, 3
