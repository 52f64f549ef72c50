WITH parties AS (
    SELECT product_id, region, store_id, inventory_status = 'overstock' AS gives,
        if(gives, stock_on_hand - 5 * reorder_point, reorder_point + 1 - stock_on_hand) AS amount
    FROM current_stock JOIN tidy_stores USING (store_id)
    WHERE age = 1 AND region <> '' AND inventory_status <> 'healthy' AND amount > 0),
queued AS (
    SELECT *, sum(amount) OVER (PARTITION BY product_id, region, gives ORDER BY amount DESC, store_id) AS upto
    FROM parties)
SELECT product_id, giver.store_id AS from_store_id, taker.store_id AS to_store_id, region,
    (least(giver.upto, taker.upto) - greatest(giver.upto - giver.amount, taker.upto - taker.amount))::BIGINT AS units
FROM queued AS giver JOIN queued AS taker USING (product_id, region)
WHERE giver.gives AND NOT taker.gives AND units > 0
