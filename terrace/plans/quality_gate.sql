-- Gate verdict of the transaction fact (DuckDB).
WITH counts AS (
    SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_transactions)) AS duplicate_rows,
           count(*) FILTER (WHERE revenue < 0) AS negative_rows
    FROM fact_transactions
)
SELECT 'fact_transactions' AS table_name, duplicate_rows, negative_rows,
       NOT (duplicate_rows > 0 OR negative_rows > 0) AS passed
FROM counts
