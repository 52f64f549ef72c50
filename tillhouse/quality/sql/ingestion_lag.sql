SELECT _source_system AS source_system, timezone('UTC', _ingested_at)::DATE AS load_date, count(*) AS row_count,
    count(*) FILTER (lag > 86400) AS late_rows, quantile_cont(lag, 0.5) AS median_lag_seconds,
    quantile_cont(lag, 0.95) AS p95_lag_seconds, max(lag) AS max_lag_seconds
FROM (SELECT *, (epoch_us(_ingested_at) - epoch_us(transaction_timestamp)) / 1000000 AS lag FROM raw_transactions)
WHERE lag IS NOT NULL
GROUP BY ALL
