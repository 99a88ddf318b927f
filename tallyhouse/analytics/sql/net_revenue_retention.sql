-- Each customer's month against the same month of the year before.
WITH compared AS (
    SELECT
        month_start,
        coalesce(revenue, 0) AS now,
        lag(revenue, 12) OVER (PARTITION BY customer_id ORDER BY month_start) AS year_ago
    FROM ${customer_months}
)
SELECT
    strftime(month_start, '%Y-%m') AS calendar_month,
    sum(year_ago)::DECIMAL(22, 2) AS year_ago_revenue,
    sum(now)::DECIMAL(22, 2) AS net_revenue,
    sum(least(now, year_ago))::DECIMAL(22, 2) AS gross_revenue,
    net_revenue::DOUBLE / year_ago_revenue::DOUBLE AS net_retention,
    gross_revenue::DOUBLE / year_ago_revenue::DOUBLE AS gross_retention
FROM compared
WHERE year_ago > 0
GROUP BY month_start
