-- Clean rows without a fact row after two runs.
WITH ${runs 2026-01-01, 2027-01-01},
subscriptions AS (FROM subscriptions_2),
payments AS (FROM payments_2),
subscription_facts AS (FROM subscription_facts_2),
payment_facts AS (FROM payment_facts_2)
FROM ${fact_findings}
