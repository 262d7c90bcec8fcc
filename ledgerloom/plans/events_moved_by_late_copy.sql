-- Events whose copies fall on different days.
WITH ev AS (
  SELECT event_id, timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS ts, customer_id, event, sku, device, load_day
  FROM web_events
),
spans AS (
  SELECT event_id, min(ts) AS kept_ts, max(ts) AS latest_ts, count(*) AS copies
  FROM ev WHERE event_id IS NOT NULL GROUP BY event_id
)
SELECT event_id, kept_ts, latest_ts, CAST(CAST(latest_ts AS DATE) - CAST(kept_ts AS DATE) AS BIGINT) AS day_shift, copies
FROM spans WHERE CAST(kept_ts AS DATE) <> CAST(latest_ts AS DATE)
