-- Every version of every customer.
WITH days AS (
    SELECT DISTINCT ON (customer_id, day) *
    FROM ${valid_customer_images}
    ORDER BY ingested_at DESC, change_id DESC NULLS LAST
),
openings AS (
    FROM days
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY day)
)
SELECT
    customer_id,
    (row_number() OVER w)::INT AS version_no,
    company_name, country, industry,
    if(row_number() OVER w = 1, least(day, signup_date), day) AS valid_from,
    coalesce(lead(day) OVER w - 1, '9999-12-31') AS valid_to,
    lead(day) OVER w IS NULL AS is_current
FROM openings
WINDOW w AS (PARTITION BY customer_id ORDER BY day)
