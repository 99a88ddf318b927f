-- The verdict on each line of a text batch.
WITH layout(target, place, name, kind, size) AS (
    VALUES ('raw_customers', 1, 'company_name', 'text', 100),
    ('raw_customers', 2, 'country', 'text', 100),
    ('raw_customers', 3, 'industry', 'text', 100),
    ('raw_customers', 4, 'signup_date', 'date', NULL),
    ('raw_plans', 1, 'plan_name', 'text', 100),
    ('raw_plans', 2, 'plan_type', 'text', 50),
    ('raw_plans', 3, 'billing_cycle_months', 'int', NULL),
    ('raw_plans', 4, 'category', 'text', 50),
    ('raw_plans', 5, 'base_price', 'money', 10),
    ('raw_subscriptions', 1, 'customer_id', 'bigint', NULL),
    ('raw_subscriptions', 2, 'plan_id', 'bigint', NULL),
    ('raw_subscriptions', 3, 'start_date', 'date', NULL),
    ('raw_subscriptions', 4, 'end_date', 'date', NULL),
    ('raw_subscriptions', 5, 'amount', 'money', 10),
    ('raw_transactions', 1, 'sub_id', 'bigint', NULL),
    ('raw_transactions', 2, 'tx_date', 'date', NULL),
    ('raw_transactions', 3, 'status', 'text', 100),
    ('raw_transactions', 4, 'amount', 'money', 8)
),
cells AS (
    SELECT
        line_id,
        len(literals) AS given,
        place, name,
        literals[place] AS cell,
        CASE WHEN kind = 'money' THEN try_cast(cell AS DECIMAL(12, 2)) END AS money,
        cell IS NULL OR CASE kind
            WHEN 'text' THEN length(cell) <= size
            WHEN 'date' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                AND try_cast(cell AS DATE) >= '0001-01-01'
            WHEN 'int' THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS INT) IS NOT NULL
            WHEN 'bigint' THEN regexp_full_match(cell, '-?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
            ELSE regexp_full_match(cell, '-?\d+(\.\d+)?') AND abs(money) < 10 ** size
        END AS fits
    FROM crm_batch_lines
    LEFT JOIN layout USING (target)
),
judged AS (
    SELECT
        line_id,
        arg_min(name, place) FILTER (fits IS NOT TRUE) AS misfit,
        max(money) AS stored,
        CASE
            WHEN count(place) = 0 THEN 'UNKNOWN_TARGET'
            WHEN max(given) IS DISTINCT FROM count(place) THEN 'WRONG_COUNT'
            WHEN misfit IS NOT NULL THEN 'BAD_VALUE'
            ELSE 'LOADED'
        END AS outcome
    FROM cells
    GROUP BY line_id
)
SELECT
    line_id, outcome,
    if(outcome = 'BAD_VALUE', misfit, NULL) AS bad_column,
    if(outcome = 'LOADED', stored, NULL) AS amount
FROM judged
