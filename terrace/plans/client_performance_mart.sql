-- The business performance mart of client 5000042 (DuckDB).
SELECT * FROM business_performance_mart WHERE client_id = 5000042
