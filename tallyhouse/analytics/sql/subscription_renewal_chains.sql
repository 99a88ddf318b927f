-- Each subscription's place in its chain of renewals.
WITH RECURSIVE links AS ${renewals},
chains AS (
    SELECT sub_id, NULL::BIGINT AS predecessor_id, sub_id AS root_id, 0 AS depth, start_date AS chain_start
    FROM ${subscription_details}
    ANTI JOIN links USING (sub_id)
    UNION ALL
    SELECT l.sub_id, l.predecessor_id, root_id, depth + 1, chain_start
    FROM chains c
    JOIN links l ON l.predecessor_id = c.sub_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS chain_size
FROM chains
