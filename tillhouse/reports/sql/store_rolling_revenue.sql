WITH periods AS (
    SELECT store_id, min(date_day) AS first_day, max(date_day) AS last_day
    FROM store_days JOIN dim_date ON date_day = transaction_date
    GROUP BY ALL),
series AS (
    SELECT periods.store_id, date_day, is_weekend, ifnull(revenue, 0) AS revenue
    FROM periods
    JOIN dim_date ON date_day BETWEEN first_day AND last_day
    LEFT JOIN store_days ON store_days.store_id = periods.store_id AND transaction_date = date_day)
SELECT *,
    sum(revenue) OVER (PARTITION BY store_id ORDER BY date_day RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY store_id ORDER BY date_day RANGE INTERVAL 27 DAYS PRECEDING) AS revenue_28d
FROM series
