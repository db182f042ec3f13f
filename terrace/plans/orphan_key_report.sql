-- Fact rows with NULL or unknown client and product keys (DuckDB).
SELECT 'client' AS dimension, count(*) AS fact_rows,
       count(*) FILTER (WHERE client_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM dim_clients)) AS unknown_keys,
       count(DISTINCT client_id) FILTER (WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM dim_clients)) AS unknown_distinct
FROM fact_transactions
UNION ALL
SELECT 'product', count(*),
       count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products)),
       count(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products))
FROM fact_transactions
