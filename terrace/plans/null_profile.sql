-- NULL count of every column of the transaction fact (DuckDB).
SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id,
       count(*) FILTER (WHERE client_id IS NULL) AS client_id,
       count(*) FILTER (WHERE product_id IS NULL) AS product_id,
       count(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date,
       count(*) FILTER (WHERE revenue IS NULL) AS revenue,
       count(*) FILTER (WHERE cost IS NULL) AS cost,
       count(*) FILTER (WHERE processing_time IS NULL) AS processing_time,
       count(*) FILTER (WHERE status IS NULL) AS status,
       count(*) FILTER (WHERE load_date IS NULL) AS load_date
FROM fact_transactions
