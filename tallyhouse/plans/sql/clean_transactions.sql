-- The payments that a first load accepts.
WITH subscriptions AS ${clean_subscriptions}
FROM ${accepted_payments}
