-- Full snapshot of the fact: every row and column (DuckDB).
SELECT * FROM fact_transactions
