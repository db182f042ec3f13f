-- Latest status and attempts per table, date and load type; ties go to SUCCESS (DuckDB).
SELECT table_name, load_date, load_type, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'FAILED') AS failures,
       arg_max(status, (processed_at, status = 'SUCCESS')) AS last_status,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM load_runs
GROUP BY table_name, load_date, load_type
