SELECT timezone('UTC', _ingested_at)::DATE AS load_date, _source_system AS source_system, count(*) AS row_count,
    count(*) FILTER (no_id) AS missing_id_rows, count(*) FILTER (bad_measure) AS bad_measure_rows,
    count(*) FILTER (bad_channel) AS bad_channel_rows, count(*) FILTER (no_store) AS unknown_store_rows,
    count(*) FILTER (no_id OR bad_measure OR bad_channel OR no_store) AS faulty_rows
FROM (
    SELECT *, transaction_id IS NULL AS no_id, ifnull(quantity <= 0 OR total_amount < 0, true) AS bad_measure,
        lower(regexp_replace(ifnull(channel, ''), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'))
            NOT IN ('online', 'in_store', 'mobile_app') AS bad_channel,
        NOT EXISTS (SELECT 1 FROM raw_stores AS store WHERE store.store_id = sale.store_id) AS no_store
    FROM raw_transactions AS sale)
GROUP BY ALL
