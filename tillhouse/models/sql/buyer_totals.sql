-- What each identified buyer has bought. Means are rounded in whole numbers.
SELECT customer_id, count(DISTINCT transaction_id) AS orders, sum(total_amount) AS spent,
    min(transaction_date) AS first_day, max(transaction_date) AS last_day, DATE '2026-01-01' - last_day AS idle,
    (((spent * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*)))::DECIMAL(36, 0) * 0.01 AS per_line,
    ((2000 * count(*) FILTER (channel = 'online') + count(*)) // (2 * count(*)))::DECIMAL(36, 0) * 0.1 AS online
FROM stg_transactions
WHERE customer_id <> ''
GROUP BY ALL
