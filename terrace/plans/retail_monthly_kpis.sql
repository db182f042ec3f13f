-- Monthly retail KPIs per category with previous-month sales and growth (DuckDB).
WITH monthly AS (
    SELECT category, year, month, sum(sales) AS total_sales, sum(profit) AS total_profit,
           count(*) AS lines, count(DISTINCT order_id) AS orders, avg(shipping_days) AS avg_shipping_days
    FROM retail_gold GROUP BY category, year, month
), with_prev AS (
    SELECT *, lag(total_sales) OVER (PARTITION BY category ORDER BY year, month) AS prev_month_sales FROM monthly
)
SELECT *, (total_sales - prev_month_sales) * 100 / NULLIF(prev_month_sales, 0) AS sales_growth_pct FROM with_prev
