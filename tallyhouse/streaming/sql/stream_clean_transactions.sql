-- The stream ends with the payments that a first load accepts.
FROM ${clean_transactions}
