-- Customer ids connected by shared natural keys.
WITH RECURSIVE images AS (
    SELECT
        customer_id,
        upper(replace(company_name, 'ß', 'ss')) AS name,
        upper(replace(country, 'ß', 'ss')) AS country,
        signup_date
    FROM (FROM raw_customers UNION ALL BY NAME FROM customer_changes)
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM images a
    JOIN images b USING (name, country, signup_date)
),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id
    FROM images
    UNION
    SELECT customer_id, other
    FROM reach
    JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY customer_id
