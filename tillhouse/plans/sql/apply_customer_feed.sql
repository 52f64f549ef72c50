SELECT * EXCLUDE (tie, age, _ingested_at, _source_system), NULL::BIGINT AS last_change_id
FROM ranked_customers ANTI JOIN feed_changes USING (customer_id)
WHERE age = 1
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, is_deleted, committed_at), change_id AS last_change_id
FROM feed_changes
QUALIFY change_id = max(change_id) OVER (PARTITION BY customer_id) AND NOT is_deleted
