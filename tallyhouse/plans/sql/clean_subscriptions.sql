-- The subscriptions that a first load accepts.
WITH customers AS ${clean_customers},
plans AS ${clean_plans}
FROM ${accepted_subscriptions}
