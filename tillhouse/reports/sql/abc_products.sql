SELECT product_id, revenue, position, so_far::DOUBLE / nullif(everything, 0) AS cumulative_share,
    CASE WHEN (so_far - revenue) * 100 < everything * 80 THEN 'A'
        WHEN (so_far - revenue) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS so_far,
        sum(revenue) OVER () AS everything
    FROM (SELECT product_id, sum(total_amount) AS revenue FROM stg_transactions WHERE product_id IS NOT NULL GROUP BY ALL)
    WINDOW best_first AS (ORDER BY revenue DESC, product_id))
