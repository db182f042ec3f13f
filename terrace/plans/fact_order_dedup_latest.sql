-- Latest loaded version of each order; ties by greatest remaining columns, NULL lowest (DuckDB).
SELECT order_id, client_id, product_id, transaction_date, revenue, cost, processing_time, status, load_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY load_date DESC NULLS LAST, client_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 transaction_date DESC NULLS LAST, revenue DESC NULLS LAST, cost DESC NULLS LAST,
                 processing_time DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM fact_transactions
)
WHERE rn = 1
