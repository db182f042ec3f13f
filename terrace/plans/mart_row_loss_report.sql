-- Row counts at each stage of the mart build for 2019-01-01..2024-12-31 (DuckDB).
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
), survivors AS (SELECT * FROM ranked WHERE rn = 1)
SELECT (SELECT count(*) FROM in_range) AS rows_read,
       (SELECT count(*) FROM survivors) AS rows_deduplicated,
       (SELECT count(*) FROM survivors WHERE revenue IS NOT NULL AND transaction_date IS NOT NULL
                                         AND client_id IS NOT NULL) AS rows_clean,
       (SELECT count(*) FROM in_range) - (SELECT count(*) FROM survivors WHERE revenue IS NOT NULL
            AND transaction_date IS NOT NULL AND client_id IS NOT NULL) AS rows_removed,
       (SELECT count(*) FROM business_performance_mart) AS rows_enriched
