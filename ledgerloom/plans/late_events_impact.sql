-- Pooled late share and mean daily late-purchase share (the mean in exact 18-place decimals).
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
),
scaled AS (
  SELECT CASE WHEN purchases > 0
              THEN (CAST(late_purchases AS HUGEINT) * 2000000000000000000 + purchases) // (2 * purchases) END AS r
  FROM late_daily
),
mean AS (
  SELECT CASE WHEN count(r) > 0 THEN (2 * sum(r) + count(r)) // (2 * count(r)) END AS m FROM scaled
)
SELECT (SELECT sum(late_events)::DOUBLE / NULLIF(sum(events), 0) FROM late_daily) AS share_late_events,
       CAST(CAST(m // 1000000000000000000 AS VARCHAR) || '.' || lpad(CAST(m % 1000000000000000000 AS VARCHAR), 18, '0')
            AS DOUBLE) AS avg_daily_late_purchase_share
FROM mean
