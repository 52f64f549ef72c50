WITH months AS (
    SELECT store_id, date_trunc('month', transaction_date)::DATE AS month_start, sum(revenue) AS revenue
    FROM store_days
    GROUP BY ALL)
SELECT this.*,
    100 * (this.revenue - last_month.revenue)::DOUBLE / nullif(last_month.revenue, 0) AS month_growth_pct,
    100 * (this.revenue - last_year.revenue)::DOUBLE / nullif(last_year.revenue, 0) AS year_growth_pct,
    sum(this.revenue) OVER (PARTITION BY this.store_id, year(this.month_start) ORDER BY this.month_start) AS ytd_revenue
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.store_id = this.store_id AND last_month.month_start + INTERVAL 1 MONTH = this.month_start
LEFT JOIN months AS last_year
    ON last_year.store_id = this.store_id AND last_year.month_start + INTERVAL 1 YEAR = this.month_start
