-- Lifetime totals per client id over the business performance mart (DuckDB).
SELECT client_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(29,2)) AS total_profit,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT (year, month)) AS active_months,
       count(DISTINCT order_id) FILTER (WHERE is_completed = 1) AS completed_orders
FROM business_performance_mart
GROUP BY client_id
