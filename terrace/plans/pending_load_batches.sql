-- Incremental (table, day) batches of Q1 2024 without a SUCCESS run (DuckDB).
WITH days AS (
    SELECT CAST(d AS DATE) AS load_date
    FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) AS g(d)
), candidates AS (
    SELECT s.table_name, days.load_date, s.load_type
    FROM table_specs s, days
    WHERE s.load_type = 'incremental'
)
SELECT c.* FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM load_runs r
    WHERE r.status = 'SUCCESS' AND r.table_name = c.table_name AND r.load_date = c.load_date
      AND r.load_type = c.load_type)
