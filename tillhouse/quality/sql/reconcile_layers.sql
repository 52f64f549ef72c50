SELECT transaction_date, count(*) AS bronze_rows,
    count(*) FILTER (transaction_id IS NULL OR (age = 1 AND NOT is_sale)) AS invalid_rows,
    count(*) FILTER (transaction_id IS NOT NULL AND age > 1) AS superseded_rows,
    count(*) FILTER (in_silver) AS silver_rows,
    ifnull(sum(copies) FILTER (in_silver), 0)::BIGINT AS gold_rows,
    ifnull(sum(total_amount) FILTER (in_silver), 0) AS silver_revenue,
    ifnull(sum(total_amount * copies) FILTER (in_silver), 0) AS gold_revenue,
    gold_rows = silver_rows AS is_balanced
FROM (
    SELECT *, age = 1 AND is_sale AS in_silver,
        greatest(1, (SELECT count(*) FROM raw_stores AS store WHERE store.store_id = sale.store_id)) AS copies
    FROM ranked_sales AS sale)
GROUP BY transaction_date
