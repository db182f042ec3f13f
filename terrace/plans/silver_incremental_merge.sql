-- Silver after merging the 2024-01-15 batch on id, without load_timestamp (DuckDB).
WITH batch AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date,
               row_number() OVER (PARTITION BY id ORDER BY last_updated_date DESC NULLS LAST,
                   first_name DESC NULLS LAST, last_name DESC NULLS LAST, is_active DESC NULLS LAST,
                   transaction_date DESC NULLS LAST, revenue DESC NULLS LAST, cost DESC NULLS LAST) AS rn
        FROM account_changes WHERE load_date = DATE '2024-01-15')
    WHERE rn = 1
)
SELECT b.id, b.first_name, b.last_name, b.is_active, b.transaction_date, b.revenue, b.cost,
       b.last_updated_date, DATE '2024-01-15' AS load_date, 'Oracle' AS source_system, 'incremental' AS load_type
FROM accounts_silver s JOIN batch b ON s.id = b.id
UNION ALL
SELECT id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date,
       load_date, source_system, load_type
FROM accounts_silver s WHERE NOT EXISTS (SELECT 1 FROM batch x WHERE x.id = s.id)
UNION ALL
SELECT b.id, b.first_name, b.last_name, b.is_active, b.transaction_date, b.revenue, b.cost,
       b.last_updated_date, DATE '2024-01-15', 'Oracle', 'incremental'
FROM batch b WHERE NOT EXISTS (SELECT 1 FROM accounts_silver s WHERE s.id = b.id)
