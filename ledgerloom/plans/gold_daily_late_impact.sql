-- Daily late-arrival impact by event day.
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
),
late_daily AS (
  SELECT CAST(ts AS DATE) AS date,
         count(*) AS events,
         count(*) FILTER (WHERE delay_h > 6) AS late_events,
         count(*) FILTER (WHERE event = 'purchase') AS purchases,
         count(*) FILTER (WHERE event = 'purchase' AND delay_h > 6) AS late_purchases
  FROM fact_web_events_v2 GROUP BY 1
)
SELECT date, events, late_events, purchases, late_purchases,
       late_events::DOUBLE / NULLIF(events, 0) AS share_late_events,
       late_purchases::DOUBLE / NULLIF(purchases, 0) AS share_late_purchases
FROM late_daily
