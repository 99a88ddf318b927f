-- Version-opening images that start no later than one that arrived before them.
WITH openings AS (
    SELECT *, if(row_number() OVER w = 1, signup_date, day) AS effective_date, row_number() OVER w AS arrival
    FROM ${valid_customer_images}
    WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at, change_id NULLS FIRST)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER w
)
SELECT
    o.customer_id, o.change_id, o.effective_date,
    max(e.effective_date) AS blocking_date,
    (blocking_date - o.effective_date)::INT AS days_back
FROM openings o
JOIN openings e
    ON e.customer_id = o.customer_id
    AND e.arrival < o.arrival
    AND e.effective_date >= o.effective_date
GROUP BY o.customer_id, o.change_id, o.effective_date
