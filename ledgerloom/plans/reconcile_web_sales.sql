-- Web purchases and the orders they led to, and both without a counterpart.
WITH copies AS (SELECT *, timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS ts_utc FROM web_events),
purchases AS (
  SELECT event_id, ts_utc AS purchase_ts, device FROM (
    SELECT * FROM copies
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts_utc NULLS FIRST, load_day NULLS FIRST, customer_id NULLS FIRST,
                                                             event NULLS FIRST, sku NULLS FIRST, device NULLS FIRST) = 1
  ) WHERE event = 'purchase' AND event_id IS NOT NULL
),
orders AS (
  SELECT order_id, sum(CASE WHEN currency = 'EUR' THEN CAST(CAST(total_amount AS DECIMAL(22,9)) * CAST(eur_usd AS DECIMAL(15,9)) AS DECIMAL(38,9))
                            ELSE CAST(total_amount AS DECIMAL(38,9)) END) AS gmv_usd
  FROM opdb_feed LEFT JOIN fx_rates ON CAST(fx_rates.date AS DATE) = CAST(timezone('UTC', to_timestamp(order_timestamp)) AS DATE)
  WHERE "table" = 'orders' GROUP BY order_id
),
links AS (
  SELECT DISTINCT event_id, order_id, purchase_ts, device, gmv_usd FROM checkouts JOIN purchases USING (event_id) JOIN orders USING (order_id)
)
SELECT event_id, order_id, purchase_ts, device,
       CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY purchase_ts NULLS FIRST, event_id) = 1 THEN gmv_usd END AS gmv_usd
FROM links
UNION ALL SELECT event_id, NULL, purchase_ts, device, NULL FROM purchases WHERE event_id NOT IN (SELECT event_id FROM links)
UNION ALL SELECT NULL, order_id, NULL, NULL, gmv_usd FROM orders o WHERE NOT EXISTS (SELECT 1 FROM links WHERE links.order_id = o.order_id)
