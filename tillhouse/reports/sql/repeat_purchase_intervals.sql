SELECT customer_id, count(*) AS orders, max(ordered_at) AS last_order_at,
    median(gap) AS median_gap_days, max(gap) AS max_gap_days
FROM (
    SELECT customer_id, min(transaction_timestamp) AS ordered_at,
        (epoch_us(ordered_at) - lag(epoch_us(ordered_at)) OVER (PARTITION BY customer_id ORDER BY ordered_at))
            / 86400000000 AS gap
    FROM stg_transactions
    WHERE customer_id <> '' AND transaction_timestamp IS NOT NULL
    GROUP BY customer_id, transaction_id)
GROUP BY customer_id
HAVING orders > 1
