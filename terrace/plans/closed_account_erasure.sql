-- Accounts closed before 2024-03-25 and their rows in the raw changes, Silver and Gold (DuckDB).
-- Reads account_history and, as silver, the outcome of all daily merges.
SELECT h.id,
       (SELECT count(*) FROM account_changes c WHERE c.id = h.id) AS raw_rows,
       (SELECT count(*) FROM silver s WHERE s.id = h.id) AS silver_rows,
       (SELECT count(*) FROM silver s WHERE s.id = h.id AND s.is_active) AS gold_rows
FROM account_history h
WHERE h.is_current AND NOT h.is_active AND h.valid_from < TIMESTAMP '2024-03-25'
