-- Typed rows of the delivered account lines whose values are all valid, without load_timestamp (DuckDB).
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN try_cast(id AS BIGINT) END AS id_v,
        CASE WHEN lower(is_active) IN ('true', 'false') THEN lower(is_active) = 'true' END AS active_v,
        CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transaction_date AS DATE) END AS day_v,
        CASE WHEN regexp_full_match(revenue, '-?[0-9]{1,16}([.][0-9]{1,2})?') THEN try_cast(revenue AS DECIMAL(18,2)) END AS revenue_v,
        CASE WHEN regexp_full_match(cost, '-?[0-9]{1,16}([.][0-9]{1,2})?') THEN try_cast(cost AS DECIMAL(18,2)) END AS cost_v,
        CASE WHEN regexp_full_match(last_updated_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
             THEN try_cast(last_updated_date AS TIMESTAMP) END AS updated_v
    FROM account_extracts
)
SELECT line_id, id_v AS id, first_name, last_name, active_v AS is_active, day_v AS transaction_date, revenue_v AS revenue,
       cost_v AS cost, updated_v AS last_updated_date, DATE '2024-06-01' AS load_date, 'Oracle' AS source_system, 'full_load' AS load_type
FROM typed
WHERE id_v IS NOT NULL AND (is_active IS NULL OR active_v IS NOT NULL) AND (transaction_date IS NULL OR day_v IS NOT NULL)
  AND (revenue IS NULL OR revenue_v IS NOT NULL) AND (cost IS NULL OR cost_v IS NOT NULL)
  AND (last_updated_date IS NULL OR updated_v IS NOT NULL)
