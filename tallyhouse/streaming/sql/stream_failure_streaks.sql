-- Runs of three or more failed payment days.
WITH days AS (
    SELECT sub_id, tx_date, bool_and(status = 'Failed') AS failed
    FROM raw_transactions
    WHERE sub_id IS NOT NULL AND year(tx_date) BETWEEN 2020 AND 2030 AND status IN ('Success', 'Failed')
    GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER w AS successes_before, lead(tx_date) OVER w AS next_day
    FROM days
    WINDOW w AS (PARTITION BY sub_id ORDER BY tx_date)
)
SELECT
    sub_id,
    min(tx_date) AS first_date,
    max(tx_date) AS last_date,
    count(*)::INT AS failed_days,
    last(next_day ORDER BY tx_date) AS recovered_date
FROM numbered
WHERE failed
GROUP BY sub_id, successes_before
HAVING count(*) >= 3
