-- Every successful payment up to 2026-06-30 in every month from its own on, in cents.
WITH schedule AS (
    SELECT
        plan_category,
        billing_cycle_months AS cycle,
        tx_date,
        (amount * 100)::BIGINT AS cents,
        unnest(generate_series(0, date_diff('month', tx_date, DATE '2026-06-30'))) AS age
    FROM ${payment_details}
    WHERE status = 'Success' AND tx_date <= DATE '2026-06-30'
),
months AS (
    SELECT
        strftime(tx_date + to_months(age::INT), '%Y-%m') AS calendar_month,
        plan_category,
        sum(if(age = 0, cents, 0)) AS paid,
        sum(if(age < cycle, cents // cycle, 0) + if(age = 0, cents % cycle, 0)) AS earned
    FROM schedule
    GROUP BY ALL
)
SELECT
    calendar_month, plan_category,
    (paid::BIGINT * 0.01)::DECIMAL(22, 2) AS collected,
    (earned::BIGINT * 0.01)::DECIMAL(22, 2) AS recognised,
    ((sum(paid - earned) OVER so_far)::BIGINT * 0.01)::DECIMAL(22, 2) AS deferred
FROM months
WINDOW so_far AS (PARTITION BY plan_category ORDER BY calendar_month)
