-- The payment fact of a first load.
WITH payments AS ${clean_transactions},
subscription_facts AS ${fact_subscription}
FROM ${keyed_payments}
