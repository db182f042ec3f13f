-- Monthly KPIs per product category over the business performance mart (DuckDB).
-- Reads the mart as business_performance_mart; averages and growth use exact integer arithmetic.
WITH monthly AS (
    SELECT product_category, year, month, quarter,
           CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
           CAST(sum(profit) AS DECIMAL(29,2)) AS total_profit,
           sum(CAST(profit_margin_pct * 100 AS HUGEINT)) AS margin_sum,
           count(profit_margin_pct) AS margin_count,
           count(order_id) AS total_orders,
           CAST(sum(processing_time) AS DOUBLE) / NULLIF(count(processing_time), 0) AS avg_processing_time,
           CAST(sum(is_completed) AS BIGINT) AS completed_orders
    FROM business_performance_mart
    GROUP BY product_category, year, month, quarter
), with_prev AS (
    SELECT *, lag(total_revenue) OVER (PARTITION BY product_category ORDER BY year, month) AS prev_month_revenue
    FROM monthly
), cents AS (
    SELECT *, CAST((total_revenue - prev_month_revenue) * 100 AS HUGEINT) AS n,
              CAST(prev_month_revenue * 100 AS HUGEINT) AS d
    FROM with_prev
)
SELECT product_category, year, month, quarter, total_revenue, total_profit,
       CAST(CAST(sign(margin_sum) * ((abs(margin_sum) * 20000 + margin_count) // NULLIF(2 * margin_count, 0))
                 AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(30,6)) AS avg_margin_pct,
       total_orders,
       avg_processing_time, completed_orders, prev_month_revenue,
       CAST(CAST(sign(n) * sign(d) * ((abs(n) * 20000 + abs(d)) // NULLIF(2 * abs(d), 0)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(35,2)) AS revenue_growth_pct
FROM cents
