-- The orders that the back office has touched. Identical rows are neighbours in the ranking.
WITH versions AS (
    SELECT * EXCLUDE (age), count(*) AS copies, min(age) AS youngest
    FROM ranked_sales
    WHERE transaction_id IN (SELECT transaction_id FROM raw_transactions WHERE _source_system = 'back_office')
    GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER line AS version, to_json(versions) AS own, lag(to_json(versions)) OVER line AS earlier
    FROM versions
    WINDOW line AS (PARTITION BY transaction_id, product_id ORDER BY youngest DESC))
SELECT transaction_id, product_id, version, copies,
    CASE WHEN youngest > 1 THEN 'superseded' WHEN is_sale THEN 'current' ELSE 'dropped' END AS fate,
    [name FOR name IN json_keys(own)[1:14] IF version > 1 AND (own ->> name) IS DISTINCT FROM (earlier ->> name)]
        AS changed_columns,
    transaction_date, store_id, customer_id, quantity, total_amount, _ingested_at, _source_system
FROM numbered
