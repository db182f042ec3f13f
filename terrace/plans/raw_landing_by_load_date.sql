-- Rows of the operational feed per load date, NULL dates included (DuckDB).
SELECT load_date, count(*) AS rows FROM source_transactions GROUP BY load_date
