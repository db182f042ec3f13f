-- Operational rows loaded on or after 2024-12-01 (DuckDB).
SELECT * FROM source_transactions WHERE load_date >= DATE '2024-12-01'
