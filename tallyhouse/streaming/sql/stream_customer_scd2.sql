-- The stream ends with the history that a rebuild gives.
FROM ${dim_customer_history}
