SELECT * FROM refresh_daily_sales
