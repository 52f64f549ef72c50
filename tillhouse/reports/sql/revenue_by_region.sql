SELECT * EXCLUDE (n, d), (sign(n) * ((2000 * abs(n) + d) // (2 * d)))::DECIMAL(36, 0) * 0.1 AS margin_pct
FROM (
    SELECT store_region, count(DISTINCT transaction_id) AS orders, sum(total_amount).round(0) AS revenue,
        sum(gross_profit).round(0) AS profit,
        (sum(gross_profit) * 10000)::HUGEINT AS n, nullif(sum(total_amount) * 10000, 0)::HUGEINT AS d
    FROM fct_sales
    GROUP BY ALL)
