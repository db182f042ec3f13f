-- Account changes of the window [2024-01-15, 2024-01-16), eight source columns (DuckDB).
SELECT id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date
FROM account_changes
WHERE last_updated_date >= TIMESTAMP '2024-01-15 00:00:00' AND last_updated_date < TIMESTAMP '2024-01-16 00:00:00'
