-- First five mart rows by order id, client, product, category, segment, region, NULLs first (DuckDB).
SELECT * FROM business_performance_mart
ORDER BY order_id NULLS FIRST, client_name NULLS FIRST, product_name NULLS FIRST,
         product_category NULLS FIRST, client_segment NULLS FIRST, client_region NULLS FIRST
LIMIT 5
