-- The first valid record of each company in `raw_customers`.
SELECT DISTINCT ON (upper(replace(company_name, 'ß', 'ss')), upper(replace(country, 'ß', 'ss')), signup_date)
    customer_id AS source_customer_id,
    company_name, country, industry, signup_date, source_updated_at
FROM raw_customers
WHERE company_name || country || industry IS NOT NULL AND year(signup_date) BETWEEN 2020 AND 2030
ORDER BY source_customer_id
