-- Funnel counts per event day and the category valid that day.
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
prod AS (
  SELECT sku, title, category, CAST(unit_cost AS DECIMAL(38,9)) AS unit_cost, CAST(active_flag AS BOOLEAN) AS active_flag,
         CAST(snapshot_date AS DATE) AS valid_from
  FROM catalog_snapshots WHERE sku IS NOT NULL AND snapshot_date IS NOT NULL
),
prod_versions AS (
  SELECT sku, title, category, unit_cost, active_flag, valid_from FROM (
    SELECT *, row_number() OVER (PARTITION BY sku, valid_from
                                 ORDER BY title NULLS FIRST, category NULLS FIRST, unit_cost NULLS FIRST, active_flag NULLS FIRST) AS rn
    FROM prod) WHERE rn = 1
),
dim_product AS (
  SELECT sku, title, category, unit_cost, active_flag, valid_from,
         COALESCE(CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to,
         lead(valid_from) OVER w IS NULL AS is_current
  FROM prod_versions
  WINDOW w AS (PARTITION BY sku ORDER BY valid_from)
),
ev_cat AS (
  SELECT CAST(e.ts AS DATE) AS date, COALESCE(p.category, 'unknown') AS category, e.event
  FROM fact_web_events e
  LEFT JOIN dim_product p ON p.sku = e.sku AND CAST(e.ts AS DATE) BETWEEN p.valid_from AND p.valid_to
)
SELECT date, category,
       count(*) FILTER (WHERE event = 'page_view') AS page_views,
       count(*) FILTER (WHERE event = 'add_to_cart') AS add_to_cart,
       count(*) FILTER (WHERE event = 'checkout_start') AS checkout_start,
       count(*) FILTER (WHERE event = 'purchase') AS purchase,
       count(*) AS events
FROM ev_cat GROUP BY 1, 2
