-- The lines that have both a customer and a date.
SELECT *, date_trunc('month', transaction_date)::DATE AS month_start
FROM stg_transactions
WHERE customer_id <> '' AND transaction_date IS NOT NULL
