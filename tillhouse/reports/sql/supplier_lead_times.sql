WITH steps AS (
    SELECT *, stock_on_order > 0 AS is_open, lag(is_open) OVER series AS was_open,
        lag(snapshot_date) OVER series AS previous_date
    FROM stg_inventory
    WHERE snapshot_date IS NOT NULL
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY snapshot_date)),
deliveries AS (
    SELECT arrival.product_id, arrival.last_received_date - ordering.snapshot_date AS days
    FROM (FROM steps WHERE was_open AND NOT is_open) AS arrival
    ASOF JOIN (FROM steps WHERE is_open AND NOT was_open) AS ordering USING (store_id, product_id, snapshot_date)
    WHERE arrival.last_received_date > arrival.previous_date AND arrival.last_received_date <= arrival.snapshot_date)
SELECT supplier_id, count(*) AS deliveries, avg(days) AS mean_lead_days, quantile_cont(days, 0.9) AS p90_lead_days,
    max(days) AS max_lead_days
FROM deliveries JOIN stg_products USING (product_id)
GROUP BY ALL
