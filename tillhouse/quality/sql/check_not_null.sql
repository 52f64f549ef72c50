-- A row of nulls is added to each table and not counted, so that an empty table still shows its columns.
WITH cells AS (
    SELECT 'raw_transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM (FROM raw_transactions UNION ALL BY NAME SELECT NULL::TEXT AS _source_system))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM (FROM raw_customers UNION ALL BY NAME SELECT NULL::TEXT AS _source_system))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM (FROM raw_products UNION ALL BY NAME SELECT NULL::TEXT AS _source_system))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_stores' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM (FROM raw_stores UNION ALL BY NAME SELECT NULL::TEXT AS _source_system))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_inventory' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM (FROM raw_inventory UNION ALL BY NAME SELECT NULL::TEXT AS _source_system))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, count(*) - 1 AS row_count, row_count - count(text) AS null_count,
    count(*) FILTER (regexp_full_match(text, '[\s\v\x85\p{Z}]*')) AS blank_count,
    if(null_count = 0, 'pass', 'fail') AS status
FROM cells
GROUP BY table_name, column_name
