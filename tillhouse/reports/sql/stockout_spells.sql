WITH out_days AS (
    SELECT store_id, product_id, snapshot_date,
        lag(snapshot_date) OVER series IS DISTINCT FROM snapshot_date - 1 AS is_first,
        lead(snapshot_date) OVER series IS DISTINCT FROM snapshot_date + 1 AS is_last
    FROM fct_inventory
    WHERE stock_on_hand = 0 AND snapshot_date IS NOT NULL
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY snapshot_date))
SELECT store_id, product_id, opening.snapshot_date AS start_date, min(closing.snapshot_date) AS end_date,
    end_date - start_date + 1 AS days, end_date = (SELECT max(snapshot_date) FROM fct_inventory) AS is_ongoing
FROM out_days AS opening JOIN out_days AS closing USING (store_id, product_id)
WHERE opening.is_first AND closing.is_last AND closing.snapshot_date >= opening.snapshot_date
GROUP BY store_id, product_id, start_date
