-- Gold account rows from accounts_silver: active only, derived columns, no audit columns (DuckDB).
WITH cents AS (
    SELECT *, CAST((revenue - cost) * 100 AS HUGEINT) AS n, CAST(revenue * 100 AS HUGEINT) AS d
    FROM accounts_silver WHERE is_active
)
SELECT id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date,
       concat_ws(' ', first_name, last_name) AS full_name,
       CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(quarter(transaction_date) AS INTEGER) AS quarter,
       CAST(revenue - cost AS DECIMAL(19,2)) AS profit,
       CAST(CAST(sign(n) * sign(d) * ((abs(n) * 20000 + abs(d)) // NULLIF(2 * abs(d), 0)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(26,2)) AS profit_margin_pct
FROM cents
