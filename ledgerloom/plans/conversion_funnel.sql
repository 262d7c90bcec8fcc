-- Trailing fourteen-day funnel before 2024-04-30.
WITH ev AS (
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
counts AS (
  SELECT count(*) FILTER (WHERE event = 'page_view') AS pv,
         count(*) FILTER (WHERE event = 'add_to_cart') AS atc,
         count(*) FILTER (WHERE event = 'checkout_start') AS cs,
         count(*) FILTER (WHERE event = 'purchase') AS pu
  FROM fact_web_events WHERE ts >= TIMESTAMP '2024-04-30 00:00:00' - INTERVAL 14 DAY
)
SELECT NULLIF(pv, 0) AS page_views, NULLIF(atc, 0) AS add_to_cart, NULLIF(cs, 0) AS checkout_start, NULLIF(pu, 0) AS purchase,
       NULLIF(atc, 0)::DOUBLE / NULLIF(pv, 0) AS add_to_cart_rate, NULLIF(pu, 0)::DOUBLE / NULLIF(pv, 0) AS conversion_rate FROM counts
