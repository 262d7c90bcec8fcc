-- The daily funnel without clients that come at every hour and view far more pages than others.
WITH kept AS (
  SELECT customer_id, event, timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS event_time
  FROM web_events
  QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY CAST(ts AS TIMESTAMPTZ) NULLS FIRST, load_day NULLS FIRST, customer_id NULLS FIRST,
             event NULLS FIRST, sku NULLS FIRST, device NULLS FIRST) = 1
),
clients AS (
  SELECT customer_id, count(*) AS events, count(*) FILTER (event = 'page_view') AS views, count(DISTINCT hour(event_time)) AS hours
  FROM kept WHERE customer_id IS NOT NULL GROUP BY customer_id
),
usual AS (SELECT avg(views / events) AS share FROM clients),
automated AS (
  SELECT customer_id FROM clients, usual WHERE hours >= 23 AND views - events * share > 6 * sqrt(events * share * (1 - share))
),
marked AS (
  SELECT CAST(event_time AS DATE) AS date, event, customer_id, coalesce(customer_id IN (FROM automated), false) AS is_automated FROM kept WHERE event_time IS NOT NULL
)
SELECT date,
       count(*) FILTER (event = 'page_view' AND NOT is_automated) AS page_views,
       count(*) FILTER (event = 'add_to_cart' AND NOT is_automated) AS add_to_cart,
       count(*) FILTER (event = 'checkout_start' AND NOT is_automated) AS checkout_start,
       count(*) FILTER (event = 'purchase' AND NOT is_automated) AS purchase,
       count(*) FILTER (event = 'add_to_cart' AND NOT is_automated) / nullif(count(*) FILTER (event = 'page_view' AND NOT is_automated), 0) AS add_to_cart_rate,
       count(*) FILTER (event = 'purchase' AND NOT is_automated) / nullif(count(*) FILTER (event = 'page_view' AND NOT is_automated), 0) AS conversion_rate,
       count(DISTINCT customer_id) FILTER (is_automated) AS automated_clients,
       count(*) FILTER (event = 'page_view' AND is_automated) AS automated_page_views,
       count(*) FILTER (event = 'purchase') / nullif(count(*) FILTER (event = 'page_view'), 0) AS conversion_rate_with_automated
FROM marked GROUP BY date
