-- Latest load date of the operational feed and its row count (DuckDB).
WITH latest AS (SELECT max(load_date) AS latest_load_date FROM source_transactions)
SELECT latest_load_date,
       (SELECT count(*) FROM source_transactions s WHERE s.load_date = latest.latest_load_date) AS rows_on_latest
FROM latest
