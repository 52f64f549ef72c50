SELECT table_name, ifnull(_source_system, 'landing') AS source_system, count(*) AS row_count,
    min(ifnull(_ingested_at, TIMESTAMPTZ '2026-02-01 00:00:00+00')) AS first_ingested_at,
    max(ifnull(_ingested_at, TIMESTAMPTZ '2026-02-01 00:00:00+00')) AS last_ingested_at
FROM (
    SELECT 'raw_transactions' AS table_name, _ingested_at, _source_system FROM raw_transactions
    UNION ALL SELECT 'raw_customers', _ingested_at, _source_system FROM raw_customers
    UNION ALL SELECT 'raw_products', _ingested_at, _source_system FROM raw_products
    UNION ALL SELECT 'raw_stores', _ingested_at, _source_system FROM raw_stores
    UNION ALL SELECT 'raw_inventory', _ingested_at, _source_system FROM raw_inventory)
GROUP BY ALL
