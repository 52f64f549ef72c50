WITH zones AS (
    SELECT store_id, name AS zone
    FROM tidy_stores JOIN pg_timezone_names() ON name = timezone
    WHERE age = 1
        AND name SIMILAR TO '(Africa|America|Antarctica|Arctic|Asia|Atlantic|Australia|Etc|Europe|Indian|Pacific)/.+')
SELECT store_id, dayofweek(wall_clock) + 1 AS day_of_week, hour(wall_clock) AS local_hour,
    count(DISTINCT transaction_id) AS orders, sum(total_amount) AS revenue
FROM (
    SELECT *, timezone(ifnull(zone, 'UTC'), transaction_timestamp) AS wall_clock
    FROM stg_transactions LEFT JOIN zones USING (store_id))
WHERE store_id IS NOT NULL AND wall_clock IS NOT NULL
GROUP BY ALL
