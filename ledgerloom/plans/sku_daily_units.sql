-- Units, lines and USD revenue per order day and SKU.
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
lines AS (
  SELECT o.order_id, o.order_ts, CAST(o.order_ts AS DATE) AS day, i.sku, i.quantity,
         CASE WHEN currency = 'USD' THEN i.line_amount WHEN currency = 'EUR' THEN CAST(CAST(i.line_amount AS DECIMAL(22,9)) * CAST(eur_usd AS DECIMAL(15,9)) AS DECIMAL(38,9)) ELSE i.line_amount END AS line_usd
  FROM items i
  JOIN orders o ON o.order_id = i.order_id
  LEFT JOIN rates r ON r.rate_date = CAST(o.order_ts AS DATE)
  
)
SELECT day AS date, sku, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines, sum(line_usd) AS gmv_usd
FROM lines GROUP BY 1, 2
