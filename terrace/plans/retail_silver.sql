-- Retail Silver from retail_orders for load date 2024-06-01, without load_timestamp (DuckDB).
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
), first_copy AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY row_id) AS rn FROM accepted)
    WHERE rn = 1
)
SELECT row_id, order_id, CAST(order_ts AS TIMESTAMP) AS order_date, CAST(ship_ts AS TIMESTAMP) AS ship_date,
       ship_mode, customer_id, customer_name, segment, country, city, state, postal_code, region, product_id,
       category, sub_category, product_name, sales, quantity, discount, profit,
       DATE '2024-06-01' AS load_date, 'Superstore_CSV' AS source_system, 'full_load' AS load_type
FROM first_copy
WHERE sales IS NOT NULL AND NOT isnan(sales) AND profit IS NOT NULL AND NOT isnan(profit)
