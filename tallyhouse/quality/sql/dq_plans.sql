-- Issues of raw plans.
WITH p AS (
    SELECT *, min(plan_id) OVER (PARTITION BY upper(replace(plan_name, 'ß', 'ss')), plan_type) AS original
    FROM raw_plans
),
wording AS (
    SELECT
        plan_id AS record_id,
        nullif(
            concat_ws(
                ', ',
                if(plan_name IS NULL, 'plan_name IS NULL', NULL),
                if(plan_type IS NULL, 'plan_type IS NULL', NULL),
                if(billing_cycle_months IS NULL, 'billing_cycle_months IS NULL', NULL),
                if(category IS NULL, 'category IS NULL', NULL),
                if(base_price IS NULL, 'base_price IS NULL', NULL)
            ),
            ''
        ) AS NULL_VALUE,
        coalesce(
            if(category NOT IN ('Starter', 'Professional', 'Enterprise'), 'category = ' || category, NULL),
            if(plan_type NOT IN ('Monthly', 'Annual'), 'plan_type = ' || plan_type, NULL)
        ) AS INVALID_CATEGORY,
        nullif(
            concat_ws(
                ', ',
                if(base_price < 0, 'base_price = ' || base_price, NULL),
                if(billing_cycle_months < 1, 'billing_cycle_months = ' || billing_cycle_months, NULL)
            ),
            ''
        ) AS NEGATIVE_NUMBER,
        if(
            original < plan_id AND plan_name || plan_type IS NOT NULL,
            'duplicate of plan_id = ' || original,
            NULL
        ) AS DUPLICATE
    FROM p
)
SELECT record_id, issue_type, '' AS detail_key, detail
FROM wording
UNPIVOT (detail FOR issue_type IN (COLUMNS(* EXCLUDE (record_id))))
