-- The latest image of every subscription.
SELECT DISTINCT ON (sub_id) *
FROM (FROM raw_subscriptions UNION ALL BY NAME FROM subscription_changes)
ORDER BY ingested_at DESC, change_id DESC NULLS LAST
