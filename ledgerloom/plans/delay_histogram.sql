-- Kept events and purchases per whole hour of delay.
WITH ev AS (
  SELECT event_id, timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS ts, customer_id, event, sku, device, load_day
  FROM web_events
),
fact_web_events_v2 AS (
  SELECT event_id, ts, customer_id, event, sku, device, load_ts, date_sub('hour', ts, load_ts) AS delay_h FROM (
    SELECT *, CAST(load_day AS TIMESTAMP) + INTERVAL 86399 SECOND AS load_ts,
           row_number() OVER (PARTITION BY event_id
                              ORDER BY ts NULLS FIRST, load_day NULLS FIRST, customer_id NULLS FIRST, event NULLS FIRST,
                                       sku NULLS FIRST, device NULLS FIRST) AS rn
    FROM ev) WHERE rn = 1
)
SELECT delay_h, count(*) AS events, count(*) FILTER (WHERE event = 'purchase') AS purchases,
       COALESCE(delay_h > 6, false) AS late
FROM fact_web_events_v2 GROUP BY delay_h
