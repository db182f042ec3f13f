-- Business performance mart for 2019-01-01..2024-12-31 (DuckDB).
-- Survivor per order: latest load_date, then greatest remaining columns, NULL lowest.
-- Margin is computed in integer cents so rounding is exact half-up.
WITH in_range AS (
    SELECT * FROM fact_transactions
    WHERE transaction_date BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY load_date DESC NULLS LAST, client_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 transaction_date DESC NULLS LAST, revenue DESC NULLS LAST, cost DESC NULLS LAST,
                 processing_time DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM in_range
), clean AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND revenue IS NOT NULL AND transaction_date IS NOT NULL AND client_id IS NOT NULL
), cents AS (
    SELECT f.*, CAST((revenue - cost) * 100 AS HUGEINT) AS n, CAST(revenue * 100 AS HUGEINT) AS d
    FROM clean f
)
SELECT f.order_id, f.client_id, c.client_name, c.client_segment, c.client_region,
       f.product_id, p.product_name, p.product_category, f.transaction_date,
       CAST(year(f.transaction_date) AS INTEGER) AS year,
       CAST(month(f.transaction_date) AS INTEGER) AS month,
       CAST(quarter(f.transaction_date) AS INTEGER) AS quarter,
       f.revenue, f.cost, CAST(f.revenue - f.cost AS DECIMAL(19,2)) AS profit,
       CAST(CAST(sign(f.n) * sign(f.d) * ((abs(f.n) * 20000 + abs(f.d)) // NULLIF(2 * abs(f.d), 0))
                 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(26,2)) AS profit_margin_pct,
       f.processing_time, f.status,
       CASE WHEN f.status = 'completed' THEN 1 ELSE 0 END AS is_completed
FROM cents f
LEFT JOIN dim_clients c ON f.client_id = c.client_id
LEFT JOIN dim_products p ON f.product_id = p.product_id
