-- Conversion of each day as known on its own evening, and as known in the end.
-- Every day's evening is rebuilt from all that had arrived by then.
WITH copies AS (
  SELECT event_id, event, load_day, timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS ts_utc FROM web_events
),
evenings AS (SELECT DISTINCT CAST(ts_utc AS DATE) AS day FROM copies WHERE ts_utc IS NOT NULL),
published AS (
  SELECT day, event FROM (
    SELECT day, event, ts_utc FROM evenings JOIN copies ON load_day <= day
    QUALIFY row_number() OVER (PARTITION BY day, event_id ORDER BY ts_utc NULLS FIRST, load_day, event NULLS FIRST) = 1
  ) WHERE CAST(ts_utc AS DATE) = day
),
settled AS (
  SELECT CAST(ts_utc AS DATE) AS day, event FROM (
    SELECT * FROM copies QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts_utc NULLS FIRST, load_day, event NULLS FIRST) = 1
  ) WHERE ts_utc IS NOT NULL
),
counts AS (
  SELECT day AS date,
         count(*) FILTER (WHERE view = 'p' AND event = 'page_view') AS page_views_published,
         count(*) FILTER (WHERE view = 's' AND event = 'page_view') AS page_views_settled,
         count(*) FILTER (WHERE view = 'p' AND event = 'purchase') AS purchases_published,
         count(*) FILTER (WHERE view = 's' AND event = 'purchase') AS purchases_settled
  FROM (SELECT 'p' AS view, * FROM published UNION ALL SELECT 's', * FROM settled) GROUP BY day
)
SELECT *, purchases_published / nullif(page_views_published, 0) AS conversion_rate_published,
       purchases_settled / nullif(page_views_settled, 0) AS conversion_rate_settled
FROM counts
