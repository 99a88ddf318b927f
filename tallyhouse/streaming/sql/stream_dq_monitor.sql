-- Daily counts of the payment feed.
SELECT
    ingested_at::DATE AS ingest_date,
    count(*) AS row_count,
    count(*) FILTER (status || sub_id || tx_date || amount IS NULL) AS null_rows,
    count(*) FILTER (status NOT IN ('Success', 'Failed', 'Refunded')) AS bad_status_rows,
    count(*) FILTER (amount < 0) AS negative_rows,
    count(*) FILTER (year(tx_date) NOT BETWEEN 2020 AND 2030) AS out_of_range_rows,
    count(sub_id) FILTER (sub_id NOT IN (SELECT sub_id FROM raw_subscriptions)) AS orphan_rows,
    count(*) FILTER (year(tx_date) BETWEEN 2020 AND 2030 AND tx_date + 7 < ingested_at::DATE) AS late_rows
FROM raw_transactions
GROUP BY 1
