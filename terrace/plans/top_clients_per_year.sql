-- Ten clients with the highest yearly revenue; ties to the smaller client id (DuckDB).
WITH yearly AS (
    SELECT year, client_id, max(client_name) AS client_name, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue
    FROM business_performance_mart GROUP BY year, client_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_revenue DESC NULLS LAST, client_id NULLS FIRST)
                   AS INTEGER) AS rank
    FROM yearly
)
SELECT year, rank, client_id, client_name, total_revenue FROM ranked WHERE rank <= 10
