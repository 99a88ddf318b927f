-- Each clean subscription in each of its active months.
WITH terms AS ${subscription_details}
FROM ${term_months}
