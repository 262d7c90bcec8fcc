-- Events-fact rows missing the event id or time.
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
)
SELECT 'events_not_null' AS test, count(*) FILTER (WHERE event_id IS NULL OR ts IS NULL) AS failures
FROM fact_web_events
