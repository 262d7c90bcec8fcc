-- USD line revenue per order day and category.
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
  
),
prod AS (
  SELECT sku, title, category, CAST(unit_cost AS DECIMAL(38,9)) AS unit_cost, CAST(active_flag AS BOOLEAN) AS active_flag,
         CAST(snapshot_date AS DATE) AS valid_from
  FROM catalog_snapshots WHERE sku IS NOT NULL AND snapshot_date IS NOT NULL
),
prod_versions AS (
  SELECT sku, title, category, unit_cost, active_flag, valid_from FROM (
    SELECT *, row_number() OVER (PARTITION BY sku, valid_from
                                 ORDER BY title NULLS FIRST, category NULLS FIRST, unit_cost NULLS FIRST, active_flag NULLS FIRST) AS rn
    FROM prod) WHERE rn = 1
),
dim_product AS (
  SELECT sku, title, category, unit_cost, active_flag, valid_from,
         COALESCE(CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to,
         lead(valid_from) OVER w IS NULL AS is_current
  FROM prod_versions
  WINDOW w AS (PARTITION BY sku ORDER BY valid_from)
),
lines_cat AS (
  SELECT l.*, p.category
  FROM lines l LEFT JOIN dim_product p ON l.sku = p.sku AND l.day BETWEEN p.valid_from AND p.valid_to
)
SELECT day AS date, COALESCE(category, 'unknown') AS category, sum(line_usd) AS gmv_usd, count(*) AS lines
FROM lines_cat GROUP BY 1, 2
