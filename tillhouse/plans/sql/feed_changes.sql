-- Each change of the customer feed once, with its row image as columns.
SELECT DISTINCT change_id, change_type = 'delete' AS is_deleted, committed_at, customer_id, unnest(row_image)
FROM customer_feed
