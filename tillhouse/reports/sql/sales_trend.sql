SELECT transaction_date, sum(gross_revenue) AS revenue, sum(gross_profit) AS profit, sum(units_sold)::BIGINT AS units
FROM fct_daily_sales
WHERE transaction_date IS NOT NULL
GROUP BY ALL
