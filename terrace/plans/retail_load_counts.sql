-- Row counts of the retail Silver load (DuckDB); reads retail Silver as retail_silver.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(order_date, '%m/%d/%Y')
                WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(order_date, '%Y-%m-%d') END AS order_ts,
           CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(ship_date, '%m/%d/%Y')
                WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(ship_date, '%Y-%m-%d') END AS ship_ts
    FROM retail_orders
), accepted AS (
    SELECT * FROM parsed WHERE order_ts IS NOT NULL AND (ship_date IS NULL OR ship_ts IS NOT NULL)
), lines AS (SELECT DISTINCT order_id, product_id FROM accepted)
SELECT (SELECT count(*) FROM retail_orders) AS rows_read,
       (SELECT count(*) FROM retail_orders) - (SELECT count(*) FROM accepted) AS rows_rejected,
       (SELECT count(*) FROM accepted) - (SELECT count(*) FROM lines) AS duplicates_removed,
       (SELECT count(*) FROM lines) - (SELECT count(*) FROM retail_silver) AS missing_removed,
       (SELECT count(*) FROM retail_silver) AS rows_loaded
