-- Silver after applying every daily batch in load_date order, without load_timestamp (DuckDB).
WITH last_batch AS (
    SELECT id, max(load_date) AS load_date FROM account_changes GROUP BY id
), winner AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT c.*, row_number() OVER (PARTITION BY c.id ORDER BY c.last_updated_date DESC NULLS LAST,
                   c.first_name DESC NULLS LAST, c.last_name DESC NULLS LAST, c.is_active DESC NULLS LAST,
                   c.transaction_date DESC NULLS LAST, c.revenue DESC NULLS LAST, c.cost DESC NULLS LAST) AS rn
        FROM account_changes c JOIN last_batch l ON c.id = l.id AND c.load_date = l.load_date)
    WHERE rn = 1
)
SELECT w.id, w.first_name, w.last_name, w.is_active, w.transaction_date, w.revenue, w.cost,
       w.last_updated_date, w.load_date, 'Oracle' AS source_system, 'incremental' AS load_type
FROM accounts_silver s JOIN winner w ON s.id = w.id
UNION ALL
SELECT id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date,
       load_date, source_system, load_type
FROM accounts_silver s WHERE NOT EXISTS (SELECT 1 FROM winner x WHERE x.id = s.id)
UNION ALL
SELECT id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date,
       load_date, 'Oracle', 'incremental'
FROM winner w WHERE NOT EXISTS (SELECT 1 FROM accounts_silver s WHERE s.id = w.id)
