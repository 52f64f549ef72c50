WITH loaded AS (
    SELECT 'stg_customers' AS view_name, customer_id AS id, _ingested_at FROM ranked_customers
    UNION ALL SELECT 'stg_products', product_id, _ingested_at FROM ranked_products
    UNION ALL SELECT 'stg_stores', store_id || '#' || age, _ingested_at FROM tidy_stores
    UNION ALL SELECT 'stg_inventory', to_json([snapshot_date::TEXT, store_id, product_id])::TEXT, _ingested_at
    FROM raw_inventory WHERE store_id || product_id IS NOT NULL)
SELECT view_name,
    count(DISTINCT id) FILTER (_ingested_at IS NULL OR _ingested_at < TIMESTAMPTZ '2025-12-01 00:00:00+00')
        AS rows_before,
    count(DISTINCT id) AS rows_after
FROM (VALUES ('stg_customers'), ('stg_products'), ('stg_stores'), ('stg_inventory')) AS views(view_name)
LEFT JOIN loaded USING (view_name)
GROUP BY ALL
UNION ALL
SELECT 'stg_transactions', (SELECT count(*) FROM lines_at_close), (SELECT count(*) FROM stg_transactions)
