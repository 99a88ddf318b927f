-- The subscription fact of a first load.
WITH subscriptions AS ${clean_subscriptions},
payments AS ${accepted_payments},
versions AS (SELECT source_customer_id, signup_date AS valid_from FROM ${clean_customers})
FROM ${pinned_subscriptions}
