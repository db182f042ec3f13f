-- Quality counts per load date of the operational feed, as_of 2025-01-01 (DuckDB).
WITH copies AS (
    SELECT *, count(*) AS n FROM source_transactions GROUP BY ALL
)
SELECT load_date, CAST(sum(n) AS BIGINT) AS total_rows, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows,
       CAST(coalesce(sum(n) FILTER (WHERE revenue < 0), 0) AS BIGINT) AS negative_rows,
       CAST(coalesce(sum(n) FILTER (WHERE transaction_date > DATE '2025-01-01'), 0) AS BIGINT) AS future_rows,
       NOT (sum(n) - count(*) > 0 OR coalesce(sum(n) FILTER (WHERE revenue < 0), 0) > 0) AS passed
FROM copies
GROUP BY load_date
