-- The customer dimension after two runs.
WITH ${runs 2026-01-01, 2027-01-01}
SELECT * EXCLUDE (created_at, updated_at), created_at, updated_at
FROM versions_2
