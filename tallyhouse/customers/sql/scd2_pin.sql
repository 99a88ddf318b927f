-- The customer version of each subscription's start.
WITH history AS ${dim_customer_history}
SELECT
    sub_id, v.version_no,
    v.country AS country_at_start,
    v.industry AS industry_at_start,
    c.country AS current_country,
    upper(replace(v.country, 'ß', 'ss')) != upper(replace(c.country, 'ß', 'ss')) AS has_moved
FROM raw_subscriptions s
LEFT JOIN history v ON v.customer_id = s.customer_id AND start_date BETWEEN v.valid_from AND v.valid_to
LEFT JOIN history c ON c.customer_id = s.customer_id AND c.is_current
