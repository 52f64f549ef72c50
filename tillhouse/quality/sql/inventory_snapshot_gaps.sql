SELECT store_id, product_id, snapshot_date + 1 AS gap_start,
    lead(snapshot_date) OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date) - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_days
FROM fct_inventory
WHERE snapshot_date IS NOT NULL
QUALIFY missing_days > 0
