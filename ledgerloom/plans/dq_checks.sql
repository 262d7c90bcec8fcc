-- The five quality checks at run day 2024-04-30.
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
),
ev AS (
  SELECT event_id, timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS ts, customer_id, event, sku, device, load_day
  FROM web_events
),
fact_web_events AS (
  SELECT event_id, ts, customer_id, event, sku, device FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY ts NULLS FIRST, load_day NULLS FIRST, customer_id NULLS FIRST,
                                          event NULLS FIRST, sku NULLS FIRST, device NULLS FIRST) AS rn
    FROM ev) WHERE rn = 1
),
ev_daily AS (
  SELECT CAST(ts AS DATE) AS date,
         count(*) FILTER (WHERE event = 'page_view') AS page_views,
         count(*) FILTER (WHERE event = 'add_to_cart') AS add_to_carts,
         count(*) FILTER (WHERE event = 'purchase') AS purchases
  FROM fact_web_events GROUP BY 1
),
ord_daily AS (
  SELECT CAST(order_ts AS DATE) AS date,
         count(*) FILTER (WHERE status <> 'cancelled') AS orders,
         sum(total_amount_usd) AS gmv_usd
  FROM fact_orders GROUP BY 1
),
scaled AS (
  SELECT e.date, d.orders, d.gmv_usd, e.page_views, e.add_to_carts, e.purchases,
         CAST(d.gmv_usd * CAST(1000000000 AS DECIMAL(10,0)) AS HUGEINT) AS gmv_nano
  FROM ev_daily e LEFT JOIN ord_daily d ON e.date = d.date
),
gold_daily_metrics AS (
  SELECT date, orders, gmv_usd,
         CASE WHEN orders > 0 THEN
           CAST(sign(gmv_nano) * ((2 * abs(gmv_nano) + orders) // (2 * orders)) AS DECIMAL(38,0))
             * CAST(0.000000001 AS DECIMAL(10,9))
         END::DECIMAL(38,9) AS aov_usd,
         add_to_carts::DOUBLE / NULLIF(page_views, 0) AS add_to_cart_rate,
         purchases::DOUBLE / NULLIF(page_views, 0) AS conversion_rate
  FROM scaled
)
SELECT 'fact_orders_pk_unique' AS test, (SELECT count(*) FROM (SELECT order_id FROM fact_orders GROUP BY order_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fact_web_events_pk_unique', (SELECT count(*) FROM (SELECT event_id FROM fact_web_events GROUP BY event_id HAVING count(*) > 1))
UNION ALL
SELECT 'orders_not_null', (SELECT count(*) FROM fact_orders WHERE order_id IS NULL OR order_ts IS NULL)
UNION ALL
SELECT 'events_not_null', (SELECT count(*) FROM fact_web_events WHERE event_id IS NULL OR ts IS NULL)
UNION ALL
SELECT 'gold_freshness', (SELECT count(*) FROM gold_daily_metrics WHERE date < DATE '2024-04-30' - INTERVAL 2 DAY)
