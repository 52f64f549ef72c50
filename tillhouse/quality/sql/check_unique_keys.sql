WITH versions AS (
    SELECT 'raw_transactions' AS table_name, [transaction_id, product_id] AS id, _ingested_at, to_json(r) AS content
    FROM raw_transactions AS r
    UNION ALL SELECT 'raw_customers', [customer_id], _ingested_at, to_json(r)
    FROM raw_customers AS r
    UNION ALL SELECT 'raw_products', [product_id], _ingested_at, to_json(r)
    FROM raw_products AS r
    UNION ALL SELECT 'raw_stores', [store_id], _ingested_at, to_json(r)
    FROM raw_stores AS r
    UNION ALL SELECT 'raw_inventory', [snapshot_date::TEXT, store_id, product_id], _ingested_at, to_json(r)
    FROM raw_inventory AS r),
ids AS (
    SELECT table_name, id, list_count(id) = len(id) AS is_whole, count(*) AS n,
        count(DISTINCT content) FILTER (place = 1) > 1 AS is_tied
    FROM (SELECT *, rank() OVER (PARTITION BY table_name, id ORDER BY _ingested_at DESC) AS place FROM versions)
    GROUP BY table_name, id)
SELECT table_name, ifnull(sum(n) FILTER (NOT is_whole), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (is_whole) AS distinct_keys, count(*) FILTER (is_whole AND n > 1) AS repeated_keys,
    ifnull(sum(n - 1) FILTER (is_whole), 0)::BIGINT AS surplus_rows, ifnull(max(n) FILTER (is_whole), 0) AS max_versions,
    count(*) FILTER (is_whole AND is_tied) AS tied_keys, if(repeated_keys = 0, 'pass', 'fail') AS status
FROM unnest(['raw_transactions', 'raw_customers', 'raw_products', 'raw_stores', 'raw_inventory']) AS t(table_name)
LEFT JOIN ids USING (table_name)
GROUP BY table_name
