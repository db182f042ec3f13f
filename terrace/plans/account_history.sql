-- Every version of every account with its period of validity, from Silver and the changes (DuckDB).
WITH dated AS (
    SELECT id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date FROM accounts_silver
    UNION ALL
    SELECT id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date FROM account_changes
), versions AS (
    SELECT * FROM dated WHERE id IS NOT NULL AND last_updated_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, last_updated_date ORDER BY first_name DESC NULLS LAST,
        last_name DESC NULLS LAST, is_active DESC NULLS LAST, transaction_date DESC NULLS LAST,
        revenue DESC NULLS LAST, cost DESC NULLS LAST) = 1
)
SELECT id, first_name, last_name, is_active, transaction_date, revenue, cost, last_updated_date AS valid_from,
       lead(last_updated_date) OVER w AS valid_to, lead(last_updated_date) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY id ORDER BY last_updated_date)
