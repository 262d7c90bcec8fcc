-- Lifetime order totals per customer.
WITH orders AS (
  SELECT order_id, customer_id, timezone('UTC', to_timestamp(order_timestamp)) AS order_ts, status, currency,
         CAST(total_amount AS DECIMAL(38,9)) AS total_amount, src_file
  FROM opdb_feed WHERE "table" = 'orders'
),
items AS (
  SELECT order_id, sku, quantity, CAST(unit_price AS DECIMAL(38,9)) AS unit_price,
         CAST(CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,9)) AS DECIMAL(38,9)) AS line_amount, src_file
  FROM opdb_feed WHERE "table" = 'order_items'
),
rates AS (
  SELECT CAST("date" AS DATE) AS rate_date, eur_usd FROM fx_rates
),
item_counts AS (
  SELECT order_id, count(*) AS item_count FROM items GROUP BY order_id
),
fact_orders AS (
  SELECT o.order_id, o.customer_id, o.order_ts, o.status, COALESCE(ic.item_count, 0) AS item_count, o.currency,
         o.total_amount AS total_amount_source,
         CASE WHEN currency = 'USD' THEN o.total_amount WHEN currency = 'EUR' THEN CAST(CAST(o.total_amount AS DECIMAL(22,9)) * CAST(eur_usd AS DECIMAL(15,9)) AS DECIMAL(38,9)) ELSE o.total_amount END AS total_amount_usd
  FROM orders o
  LEFT JOIN item_counts ic ON ic.order_id = o.order_id
  LEFT JOIN rates r ON r.rate_date = CAST(o.order_ts AS DATE)
)
SELECT customer_id, count(*) AS order_rows, count(*) FILTER (WHERE status <> 'cancelled') AS orders,
       sum(total_amount_usd) AS gmv_usd, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM fact_orders GROUP BY customer_id
