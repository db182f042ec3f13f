-- Distinct clients and orders and revenue per month of the mart (DuckDB).
SELECT year, month, count(DISTINCT client_id) AS active_clients, count(DISTINCT order_id) AS orders,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM business_performance_mart
GROUP BY year, month
