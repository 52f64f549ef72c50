SELECT column_name, bad_value, count(*) AS failing_rows, sum(total_amount) AS revenue,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM fct_sales UNPIVOT INCLUDE NULLS (bad_value FOR column_name IN (store_region, channel, store_type))
WHERE bad_value IS NULL OR NOT list_contains(CASE column_name
    WHEN 'store_region' THEN ['AMERICAS', 'EMEA', 'APAC']
    WHEN 'channel' THEN ['online', 'in_store', 'mobile_app']
    ELSE ['flagship', 'standard', 'outlet', 'warehouse'] END, bad_value)
GROUP BY ALL
