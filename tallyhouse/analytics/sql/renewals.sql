-- Each subscription that renews another, with that predecessor.
WITH s AS ${subscription_details}
SELECT DISTINCT ON (n.sub_id) n.sub_id, p.sub_id AS predecessor_id
FROM s n
JOIN s p ON p.customer_id = n.customer_id AND n.start_date - p.end_date BETWEEN 1 AND 31
ORDER BY p.end_date DESC, p.sub_id
