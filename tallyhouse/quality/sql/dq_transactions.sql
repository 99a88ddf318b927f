-- Issues of raw payments.
WITH t AS (
    SELECT
        r.*,
        min(tx_id) OVER (PARTITION BY r.sub_id, tx_date, status) AS original,
        s.sub_id AS parent,
        s.start_date, s.end_date
    FROM raw_transactions r
    LEFT JOIN raw_subscriptions s ON s.sub_id = r.sub_id
),
wording AS (
    SELECT
        tx_id AS record_id,
        if(
            amount IS NULL,
            'amount IS NULL',
            nullif(
                concat_ws(
                    ', ',
                    if(sub_id IS NULL, 'sub_id IS NULL', NULL),
                    if(tx_date IS NULL, 'tx_date IS NULL', NULL),
                    if(status IS NULL, 'status IS NULL', NULL)
                ),
                ''
            )
        ) AS NULL_VALUE,
        if(status NOT IN ('Success', 'Failed', 'Refunded'), 'status = ' || status, NULL) AS INVALID_CATEGORY,
        if(year(tx_date) NOT BETWEEN 2020 AND 2030, 'tx_date = ' || tx_date, NULL) AS DATE_OUT_OF_RANGE,
        if(amount < 0, 'amount = ' || amount, NULL) AS NEGATIVE_NUMBER,
        if(
            original < tx_id AND status || sub_id || tx_date IS NOT NULL,
            'duplicate of tx_id = ' || original,
            NULL
        ) AS DUPLICATE,
        if(
            parent IS NULL, format('sub_id = {} not found in raw.raw_subscriptions', sub_id), NULL
        ) AS MISSING_FK,
        CASE
            WHEN tx_date > end_date THEN format('tx_date ({}) > end_date ({})', tx_date, end_date)
            WHEN tx_date < start_date THEN format('tx_date ({}) < start_date ({})', tx_date, start_date)
        END AS DATE_LOGIC_ERROR_DATES
    FROM t
)
SELECT record_id, issue_type, '' AS detail_key, detail
FROM wording
UNPIVOT (detail FOR issue_type IN (COLUMNS(* EXCLUDE (record_id))))
