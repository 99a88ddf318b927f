-- The ten best-paying customers of each country and year.
WITH paid AS (
    SELECT
        year(tx_date)::INT AS tx_year,
        country, customer_id, company_name,
        sum(amount)::DECIMAL(22, 2) AS collected
    FROM ${payment_details}
    WHERE status = 'Success'
    GROUP BY ALL
    HAVING sum(amount) > 0
)
SELECT
    tx_year, country,
    (row_number() OVER (market ORDER BY collected DESC, customer_id))::INT AS rank_no,
    customer_id, company_name, collected,
    collected::DOUBLE / (sum(collected) OVER market)::DOUBLE AS share
FROM paid
WINDOW market AS (PARTITION BY tx_year, country)
QUALIFY rank_no <= 10
