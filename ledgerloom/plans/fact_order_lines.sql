-- Every order line with its revenue, and the category and cost its product had that day.
WITH snapshots AS (
  SELECT sku, category, CAST(unit_cost AS DECIMAL(18,9)) AS unit_cost, CAST(snapshot_date AS DATE) AS since FROM catalog_snapshots
  WHERE sku IS NOT NULL AND snapshot_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku, snapshot_date ORDER BY title NULLS FIRST, category NULLS FIRST, unit_cost NULLS FIRST, active_flag NULLS FIRST) = 1
),
sold AS (
  SELECT o.order_id, o.customer_id, timezone('UTC', to_timestamp(o.order_timestamp)) AS order_ts, o.status, o.currency, i.sku, i.quantity,
         CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.unit_price AS DECIMAL(18,9)) AS amount
  FROM opdb_feed i JOIN opdb_feed o ON o.order_id = i.order_id AND o."table" = 'orders' AND i."table" = 'order_items'
),
priced AS (
  SELECT sold.*, CAST(order_ts AS DATE) AS day,
         CASE WHEN currency = 'EUR' THEN CAST(CAST(amount AS DECIMAL(22,9)) * CAST(eur_usd AS DECIMAL(15,9)) AS DECIMAL(38,9)) ELSE amount END AS line_usd
  FROM sold LEFT JOIN fx_rates ON CAST(fx_rates.date AS DATE) = CAST(order_ts AS DATE)
)
SELECT order_id, customer_id, order_ts, status, p.sku, quantity, line_usd, category, unit_cost,
       CAST(line_usd - CAST(quantity AS DECIMAL(10,0)) * unit_cost AS DECIMAL(38,9)) AS margin_usd
FROM priced p ASOF LEFT JOIN snapshots s ON p.sku = s.sku AND p.day >= s.since
