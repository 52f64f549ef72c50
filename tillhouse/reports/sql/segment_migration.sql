WITH standings AS (
    SELECT account.customer_id, day::DATE AS on_day, sum(total_amount) AS spent,
        count(DISTINCT transaction_id) AS orders, on_day - max(transaction_date) AS idle
    FROM stg_customers AS account
    CROSS JOIN generate_series(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS days(day)
    LEFT JOIN dated_purchases AS line ON line.customer_id = account.customer_id AND transaction_date < day
    GROUP BY account.customer_id, on_day),
moves AS (
    SELECT on_day AS month_start,
        CASE
            WHEN spent >= 5000 AND idle <= 30 THEN 'vip_active'
            WHEN spent >= 5000 THEN 'vip_at_risk'
            WHEN spent >= 1000 AND idle <= 60 THEN 'loyal'
            WHEN orders >= 3 AND idle <= 90 THEN 'regular'
            WHEN orders >= 1 THEN 'occasional'
            ELSE 'prospect'
        END AS to_segment,
        lag(to_segment) OVER (PARTITION BY customer_id ORDER BY on_day) AS from_segment
    FROM standings)
SELECT month_start, from_segment, to_segment, count(*) AS customers,
    customers / sum(customers) OVER (PARTITION BY month_start, from_segment) AS share
FROM moves
WHERE from_segment IS NOT NULL
GROUP BY month_start, from_segment, to_segment
