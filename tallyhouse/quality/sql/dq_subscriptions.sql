-- Issues of raw subscriptions. After a colon, a column's name gives the detail key.
WITH s AS (
    SELECT
        *,
        min(sub_id) OVER (PARTITION BY customer_id, plan_id, start_date) AS original,
        (SELECT signup_date FROM raw_customers c WHERE c.customer_id = r.customer_id) AS signup_date
    FROM raw_subscriptions r
),
wording AS (
    SELECT
        sub_id AS record_id,
        nullif(
            concat_ws(
                ', ',
                if(customer_id IS NULL, 'customer_id IS NULL', NULL),
                if(plan_id IS NULL, 'plan_id IS NULL', NULL),
                if(start_date IS NULL, 'start_date IS NULL', NULL)
            ),
            ''
        ) AS NULL_VALUE,
        if(
            end_date < start_date, format('end_date ({}) < start_date ({})', end_date, start_date), NULL
        ) AS DATE_LOGIC_ERROR_DATES,
        if(
            signup_date > start_date,
            format('signup_date ({}) > start_date ({})', signup_date, start_date),
            NULL
        ) AS DATE_LOGIC_ERROR_SIGNUP,
        nullif(
            concat_ws(
                ', ',
                if(year(start_date) NOT BETWEEN 2020 AND 2030, 'start_date = ' || start_date, NULL),
                if(year(end_date) NOT BETWEEN 2020 AND 2030, 'end_date = ' || end_date, NULL)
            ),
            ''
        ) AS DATE_OUT_OF_RANGE,
        CASE sign(amount)
            WHEN -1 THEN 'amount = ' || amount
            WHEN 0 THEN 'amount = 0 (zero-amount subscriptions are not allowed)'
        END AS NEGATIVE_NUMBER,
        if(
            original < sub_id AND '' || customer_id || plan_id || start_date IS NOT NULL,
            'duplicate of sub_id = ' || original,
            NULL
        ) AS DUPLICATE,
        if(
            customer_id NOT IN (SELECT customer_id FROM raw_customers),
            format('customer_id = {} not found in raw.raw_customers', customer_id),
            NULL
        ) AS "MISSING_FK:customer_id",
        if(
            plan_id NOT IN (SELECT plan_id FROM raw_plans),
            format('plan_id = {} not found in raw.raw_plans', plan_id),
            NULL
        ) AS "MISSING_FK:plan_id"
    FROM s
)
SELECT record_id, split_part(issue, ':', 1) AS issue_type, split_part(issue, ':', 2) AS detail_key, detail
FROM wording
UNPIVOT (detail FOR issue IN (COLUMNS(* EXCLUDE (record_id))))
