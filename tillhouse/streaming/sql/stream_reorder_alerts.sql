WITH series AS (
    SELECT *, inventory_status IN ('stockout', 'low_stock') AS is_short,
        bool_and(is_short) OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date DESC) AS short_ever_since
    FROM fct_inventory
    WHERE snapshot_date IS NOT NULL)
SELECT store_id, product_id, snapshot_date, inventory_status, stock_on_hand, reorder_point,
    min(snapshot_date) OVER pair AS alert_since
FROM series
WHERE short_ever_since
WINDOW pair AS (PARTITION BY store_id, product_id)
QUALIFY snapshot_date = max(snapshot_date) OVER pair
