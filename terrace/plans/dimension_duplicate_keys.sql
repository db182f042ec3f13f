-- Dimension ids listed more than once, with copies and distinct versions (DuckDB).
SELECT 'client' AS dimension, client_id AS id, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_clients d WHERE d.client_id = c.client_id)) AS versions
FROM dim_clients c GROUP BY client_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_products d WHERE d.product_id = p.product_id))
FROM dim_products p GROUP BY product_id HAVING count(*) > 1
