-- Daily windows of account changes from 2024-01-01: rows and distinct ids (DuckDB).
SELECT date_trunc('day', last_updated_date) AS window_start,
       date_trunc('day', last_updated_date) + INTERVAL 1 DAY AS window_end,
       count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM account_changes
WHERE last_updated_date >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY 1, 2
