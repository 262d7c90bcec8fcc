-- Order ids on more than one order row.
WITH o AS (SELECT * FROM opdb_feed WHERE "table" = 'orders' AND order_id IS NOT NULL)
SELECT order_id, count(*) AS order_rows,
       count(DISTINCT ("table", customer_id, created_at, status, country, op_ts, order_id, order_timestamp,
                       currency, total_amount, sku, quantity, unit_price)) AS distinct_rows,
       count(DISTINCT customer_id) AS distinct_customers, count(DISTINCT src_file) AS files
FROM o GROUP BY order_id HAVING count(*) >= 2
