-- Clean customers after two runs.
WITH ${runs 2026-01-01, 2027-01-01}
FROM next_customers_2
