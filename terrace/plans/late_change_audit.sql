-- Changes landed later than the day after their change date (DuckDB).
SELECT id, last_updated_date, load_date,
       CAST(date_diff('day', CAST(last_updated_date AS DATE) + INTERVAL 1 DAY, load_date) AS INTEGER) AS days_late
FROM account_changes
WHERE last_updated_date IS NOT NULL AND load_date > CAST(last_updated_date AS DATE) + INTERVAL 1 DAY
