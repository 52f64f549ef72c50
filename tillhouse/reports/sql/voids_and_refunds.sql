WITH lines AS (
    SELECT *, ifnull(quantity = 0, false) AS is_void,
        NOT is_void AND ifnull(least(quantity, total_amount) < 0, false) AS is_refund
    FROM ranked_sales
    WHERE age = 1 AND transaction_id IS NOT NULL)
SELECT store_id, date_trunc('month', transaction_date)::DATE AS month_start, count(*) FILTER (is_sale) AS sale_lines,
    count(*) FILTER (is_void) AS void_lines, count(*) FILTER (is_refund) AS refund_lines,
    count(*) FILTER (NOT (is_sale OR is_void OR is_refund)) AS incomplete_lines,
    ifnull(sum(total_amount) FILTER (is_sale), 0) AS revenue,
    ifnull(sum(abs(total_amount)) FILTER (is_refund), 0) AS refunded,
    refunded::DOUBLE / nullif(revenue::DOUBLE, 0) AS refund_rate
FROM lines
GROUP BY store_id, month_start
