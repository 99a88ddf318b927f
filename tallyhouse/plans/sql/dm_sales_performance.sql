-- The mart of a first load.
WITH terms AS ${subscription_details},
successes AS (FROM ${payment_details} WHERE status = 'Success')
FROM ${monthly_sales}
