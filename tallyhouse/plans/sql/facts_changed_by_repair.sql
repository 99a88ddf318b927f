-- The stored subscription facts whose totals a repair run changes: those that gain a lost or a new payment.
WITH ${runs 2026-01-01, 2027-01-01, 2027-01-02},
gaining AS (
    SELECT parent_id AS sub_id
    FROM ${late_parent_losses}
    WHERE table_name = 'raw_transactions'
    UNION
    SELECT source_sub_id
    FROM (FROM payments_3 EXCEPT FROM payments_2)
)
SELECT sub_id
FROM subscription_facts_2
SEMI JOIN gaining USING (sub_id)
