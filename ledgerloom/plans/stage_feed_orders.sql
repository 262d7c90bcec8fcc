-- Order rows of the feed, typed; nothing dropped.
WITH orders AS (
  SELECT order_id, customer_id, timezone('UTC', to_timestamp(order_timestamp)) AS order_ts, status, currency,
         CAST(total_amount AS DECIMAL(38,9)) AS total_amount, src_file
  FROM opdb_feed WHERE "table" = 'orders'
)
SELECT order_id, customer_id, order_ts, status, currency, total_amount, src_file FROM orders
