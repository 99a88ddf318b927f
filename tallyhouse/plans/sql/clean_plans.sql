-- The first valid record of each plan in `raw_plans`.
SELECT DISTINCT ON (upper(replace(plan_name, 'ß', 'ss')), plan_type)
    plan_id AS source_plan_id,
    plan_name, plan_type, billing_cycle_months, category, base_price, source_updated_at
FROM raw_plans
WHERE plan_name IS NOT NULL
    AND base_price > 0
    AND billing_cycle_months >= 1
    AND list_contains(['Monthly', 'Annual'], plan_type)
    AND list_contains(['Starter', 'Professional', 'Enterprise'], category)
ORDER BY source_plan_id
