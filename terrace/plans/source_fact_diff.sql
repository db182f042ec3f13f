-- Insert / update / same classification of source keys loaded since 2024-10-01 (DuckDB).
WITH src AS (
    SELECT * FROM source_transactions WHERE load_date >= DATE '2024-10-01'
), winner AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, count(*) OVER (PARTITION BY order_id, client_id) AS source_rows,
               row_number() OVER (
                   PARTITION BY order_id, client_id
                   ORDER BY load_date DESC NULLS LAST, product_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
                            revenue DESC NULLS LAST, cost DESC NULLS LAST, processing_time DESC NULLS LAST,
                            status DESC NULLS LAST) AS rn
        FROM src WHERE order_id IS NOT NULL AND client_id IS NOT NULL)
    WHERE rn = 1
), touched AS (
    SELECT w.order_id, w.client_id, count(*) AS target_rows,
           count(*) FILTER (WHERE f.product_id IS NOT DISTINCT FROM w.product_id
                              AND f.transaction_date IS NOT DISTINCT FROM w.transaction_date
                              AND f.revenue IS NOT DISTINCT FROM w.revenue
                              AND f.cost IS NOT DISTINCT FROM w.cost
                              AND f.processing_time IS NOT DISTINCT FROM w.processing_time
                              AND f.status IS NOT DISTINCT FROM w.status
                              AND f.load_date IS NOT DISTINCT FROM w.load_date) AS equal_rows
    FROM winner w JOIN fact_transactions f ON f.order_id = w.order_id AND f.client_id = w.client_id
    GROUP BY w.order_id, w.client_id
)
SELECT w.order_id, w.client_id,
       CASE WHEN t.target_rows IS NULL THEN 'insert' WHEN t.equal_rows = t.target_rows THEN 'same'
            ELSE 'update' END AS action,
       coalesce(t.target_rows, 0) AS target_rows, w.source_rows
FROM winner w LEFT JOIN touched t ON t.order_id = w.order_id AND t.client_id = w.client_id
UNION ALL
SELECT order_id, client_id, 'insert', 0, 1 FROM src WHERE order_id IS NULL OR client_id IS NULL
