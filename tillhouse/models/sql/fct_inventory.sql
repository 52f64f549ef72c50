-- Without the hash key.
SELECT * EXCLUDE (last_received_date, last_sold_date, _ingested_at, _source_system),
    CASE
        WHEN stock_on_hand = 0 THEN 'stockout'
        WHEN stock_on_hand <= reorder_point THEN 'low_stock'
        WHEN stock_on_hand > 5 * reorder_point::HUGEINT THEN 'overstock'
        ELSE 'healthy'
    END AS inventory_status,
    TIMESTAMPTZ '2026-01-01 00:00:00+00' AS _updated_at
FROM stg_inventory
