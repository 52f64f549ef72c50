-- Percentages are worked out in whole numbers, because decimal division gives a double here.
SELECT * EXCLUDE (lines, n, d),
    ((ifnull(d, 0) + 50 * lines) // (100 * lines))::DECIMAL(36, 0) * 0.01 AS avg_transaction_value,
    (sign(n) * sign(d) * (((abs(n) * 2000000000 + abs(d)) // (2 * abs(d)) + 50000) // 100000))::DECIMAL(36, 0) * 0.01
        AS margin_pct,
    TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _updated_at
FROM (
    SELECT transaction_date, store_id, store_region, channel, count(*) AS lines,
        count(DISTINCT transaction_id) AS transaction_count, sum(quantity)::BIGINT AS units_sold,
        count(DISTINCT customer_id) AS unique_customers, sum(total_amount).round(2) AS gross_revenue,
        sum(discount_amount).round(2) AS total_discounts, sum(sale.gross_profit).round(2) AS gross_profit,
        (sum(sale.gross_profit) * 10000)::HUGEINT AS n, nullif(sum(total_amount) * 10000, 0)::HUGEINT AS d
    FROM fct_sales AS sale
    GROUP BY ALL)
