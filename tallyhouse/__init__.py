"""A subscription-sales warehouse on Spark: from CRM exports to a monthly sales mart and its audits."""
