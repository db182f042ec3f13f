-- Revenue, profit, distinct orders and clients at every level of the dashboards (DuckDB).
-- Reads the mart as business_performance_mart.
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(quarter) = 0 THEN 'quarter'
            WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS period,
       year, quarter, month,
       grouping(client_region) = 0 AS by_region, client_region,
       grouping(client_segment) = 0 AS by_segment, client_segment,
       grouping(product_category) = 0 AS by_category, product_category,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(29,2)) AS total_profit,
       count(DISTINCT order_id) AS orders, count(DISTINCT client_id) AS clients
FROM business_performance_mart
GROUP BY ROLLUP (year, quarter, month), CUBE (client_region, client_segment, product_category)
