SELECT DISTINCT transaction_id, product_id, store_id, transaction_date
FROM raw_transactions AS sale JOIN raw_inventory AS stock USING (store_id, product_id)
WHERE transaction_id IS NOT NULL AND quantity > 0 AND stock_on_hand = 0 AND snapshot_date = transaction_date - 1
    AND abs(epoch_us(sale._ingested_at) - epoch_us(stock._ingested_at)) <= 168 * 3600000000
