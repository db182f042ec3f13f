-- Accounts that Silver holds wrongly after the logged loads (DuckDB).
WITH loaded AS (
    SELECT c.* FROM account_changes c WHERE c.load_date IN (
        SELECT load_date FROM load_runs
        WHERE table_name = 'account_changes' AND load_type = 'incremental' AND status = 'SUCCESS')
), last_batch AS (
    SELECT id, max(load_date) AS load_date FROM loaded GROUP BY id
), silver AS (
    SELECT l.id, max(l.last_updated_date) AS silver_updated
    FROM loaded l JOIN last_batch b ON l.id = b.id AND l.load_date = b.load_date GROUP BY l.id
    UNION ALL
    SELECT id, max(last_updated_date) FROM accounts_silver
    WHERE id NOT IN (SELECT id FROM last_batch WHERE id IS NOT NULL) GROUP BY id
), source AS (
    SELECT id, max(last_updated_date) AS source_updated
    FROM (SELECT id, last_updated_date FROM accounts_silver UNION ALL SELECT id, last_updated_date FROM account_changes)
    WHERE id IS NOT NULL GROUP BY id
), seen AS (
    SELECT id, last_updated_date FROM accounts_silver UNION SELECT id, last_updated_date FROM loaded
)
SELECT s.id,
       CASE WHEN v.id IS NULL THEN 'missing'
            WHEN EXISTS (SELECT 1 FROM seen WHERE seen.id = s.id AND seen.last_updated_date = s.source_updated)
            THEN 'overwritten' ELSE 'not_loaded' END AS problem,
       s.source_updated, v.silver_updated
FROM source s LEFT JOIN silver v ON s.id = v.id
WHERE v.id IS NULL OR (s.source_updated IS NOT NULL AND (v.silver_updated IS NULL OR v.silver_updated < s.source_updated))
