-- The distinct valid images of customers, with the values that versions track.
SELECT DISTINCT
    *,
    source_updated_at::DATE AS day,
    [upper(replace(company_name, 'ß', 'ss')), upper(replace(country, 'ß', 'ss')), industry] AS tracked
FROM (FROM raw_customers UNION ALL BY NAME FROM customer_changes)
WHERE company_name || country || industry IS NOT NULL AND year(signup_date) BETWEEN 2020 AND 2030
