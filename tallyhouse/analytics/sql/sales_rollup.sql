-- Money and paying customers at five levels.
SELECT
    level_no::INT AS level_no,
    if(level_no >= 1, year(tx_date), NULL)::INT AS tx_year,
    if(level_no >= 2, quarter(tx_date), NULL)::INT AS tx_quarter,
    if(level_no >= 3, p.plan_category, NULL) AS plan_category,
    if(level_no = 4, p.country, NULL) AS country,
    sum(if(status = 'Success', amount, 0))::DECIMAL(22, 2) AS collected,
    sum(if(status = 'Refunded', amount, 0))::DECIMAL(22, 2) AS refunded,
    (collected - refunded)::DECIMAL(22, 2) AS net_collected,
    count(DISTINCT customer_id) FILTER (status = 'Success') AS paying_customers
FROM ${payment_details} p, range(5) levels(level_no)
GROUP BY 1, 2, 3, 4, 5
