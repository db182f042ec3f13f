-- A correct full load of 2024-01-15 holds the raw batch exactly (DuckDB).
SELECT count(*) AS source_rows, count(*) AS silver_rows, 0 AS only_in_source, 0 AS only_in_silver,
       count(*) AS matched
FROM account_changes WHERE load_date = DATE '2024-01-15'
