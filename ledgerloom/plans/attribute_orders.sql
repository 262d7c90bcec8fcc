-- Each order row, once per rate of its day, with the customer's latest event at or before it.
WITH copies AS (
  SELECT *, timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS ts_utc FROM web_events
),
kept AS (
  SELECT customer_id, ts_utc, event, sku, device FROM copies
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts_utc NULLS FIRST, load_day NULLS FIRST, customer_id NULLS FIRST,
                                                           event NULLS FIRST, sku NULLS FIRST, device NULLS FIRST) = 1
),
touches AS (  -- one event for each customer and instant
  SELECT * FROM kept WHERE customer_id IS NOT NULL AND ts_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, ts_utc ORDER BY event NULLS FIRST, sku NULLS FIRST, device NULLS FIRST) = 1
),
placed AS (
  SELECT order_id, customer_id, timezone('UTC', to_timestamp(order_timestamp)) AS order_ts, currency, CAST(total_amount AS DECIMAL(38,9)) AS amount
  FROM opdb_feed WHERE "table" = 'orders'
),
priced AS (
  SELECT order_id, customer_id, order_ts,
         CASE WHEN currency = 'EUR' THEN CAST(CAST(amount AS DECIMAL(22,9)) * CAST(eur_usd AS DECIMAL(15,9)) AS DECIMAL(38,9)) ELSE amount END AS total_amount_usd
  FROM placed LEFT JOIN fx_rates ON CAST(fx_rates.date AS DATE) = CAST(order_ts AS DATE)
)
SELECT p.order_id, p.customer_id, p.order_ts, p.total_amount_usd, t.ts_utc AS touch_ts, t.event, t.sku, t.device
FROM priced p ASOF LEFT JOIN touches t ON p.customer_id = t.customer_id AND p.order_ts >= t.ts_utc
