-- The snapshots of the latest date.
SELECT *
FROM fct_inventory
WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_inventory)
