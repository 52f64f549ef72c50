SELECT * EXCLUDE (_updated_at)
FROM fct_daily_sales
