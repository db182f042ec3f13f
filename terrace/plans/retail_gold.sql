-- Retail Gold from retail Silver: calendar parts, margin, discounted revenue, shipping days, flag (DuckDB).
SELECT * EXCLUDE (load_date, source_system, load_type),
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(quarter(order_date) AS INTEGER) AS quarter, monthname(order_date) AS month_name,
       round_even(profit / NULLIF(sales, 0) * 100 * 100, 0) / 100 AS profit_margin_pct,
       round_even(sales * (1 - discount) * 100, 0) / 100 AS revenue_after_discount,
       CAST(floor(date_diff('microseconds', order_date, ship_date) / 86400000000) AS INTEGER) AS shipping_days,
       coalesce(segment = 'Corporate', false) AS is_enterprise
FROM retail_silver
