-- Clients by the month of their first order, and those active in each later month (DuckDB).
-- Reads the mart as business_performance_mart.
WITH active AS (
    SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS order_month,
           CAST(date_trunc('month', min(transaction_date) OVER (PARTITION BY client_id)) AS DATE) AS cohort_month
    FROM business_performance_mart
), sizes AS (
    SELECT cohort_month, count(DISTINCT client_id) AS cohort_clients FROM active GROUP BY cohort_month
), months AS (
    SELECT cohort_month, order_month, count(DISTINCT client_id) AS active_clients, sum(revenue) AS revenue
    FROM active GROUP BY cohort_month, order_month
)
SELECT cohort_month, CAST(datediff('month', cohort_month, order_month) AS INTEGER) AS months_since, cohort_clients, active_clients,
       CAST(((active_clients * 20000 + cohort_clients) // (2 * cohort_clients)) * 0.01 AS DECIMAL(5,2)) AS retention_pct,
       CAST(revenue AS DECIMAL(28,2)) AS revenue
FROM months JOIN sizes USING (cohort_month)
