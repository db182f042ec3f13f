-- Silver after a full load of 2024-01-15, without the run-time column (DuckDB).
SELECT id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date,
       load_date, 'Oracle' AS source_system, 'full_load' AS load_type
FROM account_changes WHERE load_date = DATE '2024-01-15'
