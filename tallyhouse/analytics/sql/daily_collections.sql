-- The calendar dimension with each day's clean payments.
WITH days AS (SELECT range::DATE AS day FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY))
SELECT
    strftime(day, '%Y%m%d')::INT AS date_key,
    day AS full_date,
    year(day)::INT AS year,
    quarter(day)::INT AS quarter,
    month(day)::INT AS month,
    monthname(day) AS month_name,
    dayofmonth(day)::INT AS day_of_month,
    isodow(day)::INT AS day_of_week,
    dayname(day) AS day_name,
    isodow(day) > 5 AS is_weekend,
    week(day)::INT AS week_of_year,
    count(*) FILTER (status = 'Success') AS payment_count,
    sum(if(status = 'Success', amount, 0))::DECIMAL(22, 2) AS collected,
    sum(if(status = 'Refunded', amount, 0))::DECIMAL(22, 2) AS refunded
FROM days
LEFT JOIN ${clean_transactions} ON tx_date = day
GROUP BY day
