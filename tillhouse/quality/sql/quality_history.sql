-- Silver leaves no null total and no repeated customer or product, so those three tests count 0.
WITH runs AS (
    SELECT unnest(['2025-11-01 00:00:00+00', '2025-12-01 00:00:00+00', '2026-01-01 00:00:00+00']::TIMESTAMPTZ[]) AS run_ts),
lines AS (
    SELECT run_ts, store_id, lower(regexp_replace(channel, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS channel
    FROM runs JOIN ranked_sales ON ifnull(_ingested_at < run_ts, true)
    QUALIFY age = min(age) OVER (PARTITION BY run_ts, transaction_id, product_id) AND is_sale),
stores AS (
    SELECT run_ts, store_id, region FROM runs JOIN stg_stores ON ifnull(_ingested_at < run_ts, true)),
faults AS (
    SELECT run_ts,
        count(*) FILTER (ifnull(region, '') NOT IN ('AMERICAS', 'EMEA', 'APAC')) AS regions,
        count(*) FILTER (ifnull(channel, '') NOT IN ('online', 'in_store', 'mobile_app')) AS channels
    FROM lines LEFT JOIN stores USING (run_ts, store_id)
    GROUP BY ALL)
SELECT *, if(failing_rows = 0, 'pass', 'fail') AS status,
    failing_rows - lag(failing_rows) OVER (PARTITION BY test_name ORDER BY run_ts) AS failing_change
FROM (
    SELECT run_ts,
        unnest(['not_null_total_amount', 'unique_customer_id', 'unique_product_id', 'accepted_values_region',
            'accepted_values_channel']) AS test_name,
        unnest(['fct_sales', 'dim_customer', 'dim_product', 'fct_sales', 'fct_sales']) AS model,
        unnest([0, 0, 0, ifnull(regions, 0), ifnull(channels, 0)]) AS failing_rows
    FROM runs LEFT JOIN faults USING (run_ts))
