-- Transaction date range of the fact and its NULL dates (DuckDB).
SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date,
       count(*) FILTER (WHERE transaction_date IS NULL) AS null_dates
FROM fact_transactions
