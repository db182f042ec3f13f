-- Retail rows whose order or ship date text is missing or not an accepted date (DuckDB).
WITH parsed AS (
    SELECT row_id, order_date, ship_date,
           CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(order_date, '%m/%d/%Y')
                WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(order_date, '%Y-%m-%d') END AS order_ts,
           CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(ship_date, '%m/%d/%Y')
                WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(ship_date, '%Y-%m-%d') END AS ship_ts
    FROM retail_orders
)
SELECT row_id, 'order_date' AS column_name, order_date AS value FROM parsed WHERE order_ts IS NULL
UNION ALL
SELECT row_id, 'ship_date', ship_date FROM parsed WHERE ship_date IS NOT NULL AND ship_ts IS NULL
