-- Issues of raw customers. DuckDB upper-cases the sharp s to one letter, so it is spelled out first.
WITH c AS (
    SELECT
        *,
        min(customer_id) OVER (
            PARTITION BY upper(replace(company_name, 'ß', 'ss')),
            upper(replace(country, 'ß', 'ss')),
            signup_date
        ) AS original
    FROM raw_customers
),
wording AS (
    SELECT
        customer_id AS record_id,
        nullif(
            concat_ws(
                ', ',
                if(company_name IS NULL, 'company_name IS NULL', NULL),
                if(country IS NULL, 'country IS NULL', NULL),
                if(industry IS NULL, 'industry IS NULL', NULL),
                if(signup_date IS NULL, 'signup_date IS NULL', NULL)
            ),
            ''
        ) AS NULL_VALUE,
        if(
            year(signup_date) NOT BETWEEN 2020 AND 2030, format('signup_date = {}', signup_date), NULL
        ) AS DATE_OUT_OF_RANGE,
        if(
            original < customer_id AND company_name || country || signup_date IS NOT NULL,
            format('duplicate of customer_id = {}', original),
            NULL
        ) AS DUPLICATE
    FROM c
)
SELECT record_id, issue_type, '' AS detail_key, detail
FROM wording
UNPIVOT (detail FOR issue_type IN (COLUMNS(* EXCLUDE (record_id))))
