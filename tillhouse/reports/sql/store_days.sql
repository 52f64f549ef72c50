-- Revenue per store and day with sales.
SELECT store_id, transaction_date, sum(total_amount) AS revenue
FROM stg_transactions
WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
