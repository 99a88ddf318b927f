-- Kaplan-Meier estimates on 2026-06-30. An age is found by counting the monthly anniversaries reached.
WITH aged AS (
    SELECT
        sub_id, plan_category, plan_type,
        end_date <= DATE '2026-06-30' AS has_ended,
        max(months)::INT AS age_months
    FROM ${subscription_details}, range(133) anniversaries(months)
    WHERE start_date + to_months(months::INT) <= least(end_date, DATE '2026-06-30')
    GROUP BY ALL
),
steps AS (
    SELECT
        plan_category, plan_type, a.age_months,
        count(*) AS at_risk,
        count(*) FILTER (s.age_months = a.age_months AND has_ended) AS ended
    FROM (SELECT DISTINCT plan_category, plan_type, age_months FROM aged) a
    JOIN aged s USING (plan_category, plan_type)
    WHERE s.age_months >= a.age_months
    GROUP BY ALL
)
SELECT *, round(product(1 - ended / at_risk) OVER curve, 9) AS survival
FROM steps
WINDOW curve AS (PARTITION BY plan_category, plan_type ORDER BY age_months)
