-- State of every account as of 2024-02-15 00:00 from Silver and the changes (DuckDB).
WITH candidates AS (
    SELECT id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date
    FROM accounts_silver WHERE last_updated_date < TIMESTAMP '2024-02-15 00:00:00'
    UNION ALL
    SELECT id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date
    FROM account_changes WHERE last_updated_date < TIMESTAMP '2024-02-15 00:00:00'
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_updated_date DESC NULLS LAST,
               first_name DESC NULLS LAST, last_name DESC NULLS LAST, is_active DESC NULLS LAST,
               transaction_date DESC NULLS LAST, revenue DESC NULLS LAST, cost DESC NULLS LAST) AS rn
    FROM candidates)
WHERE rn = 1
