-- Visits: a customer's events, cut wherever more than 30 minutes pass without one.
WITH copies AS (
  SELECT *, timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS ts_utc FROM web_events
),
kept AS (
  SELECT customer_id, ts_utc, event FROM copies
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts_utc NULLS FIRST, load_day NULLS FIRST, customer_id NULLS FIRST,
                                                           event NULLS FIRST, sku NULLS FIRST, device NULLS FIRST) = 1
),
pauses AS (
  SELECT *, ts_utc > lag(ts_utc) OVER w + INTERVAL 30 MINUTE AS begins FROM kept
  WHERE customer_id IS NOT NULL AND ts_utc IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY ts_utc)
),
visits AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY customer_id ORDER BY ts_utc) AS visit FROM pauses
)
SELECT customer_id, min(ts_utc) AS session_start, max(ts_utc) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event = 'page_view') AS page_views, count(*) FILTER (WHERE event = 'add_to_cart') AS add_to_cart,
       count(*) FILTER (WHERE event = 'checkout_start') AS checkout_start, count(*) FILTER (WHERE event = 'purchase') AS purchases
FROM visits GROUP BY customer_id, visit
