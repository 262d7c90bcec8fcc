-- Order-history days with no rate or more than one.
WITH span AS (
  SELECT min(CAST(timezone('UTC', to_timestamp(order_timestamp)) AS DATE)) AS lo,
         max(CAST(timezone('UTC', to_timestamp(order_timestamp)) AS DATE)) AS hi
  FROM opdb_feed WHERE "table" = 'orders' AND order_timestamp IS NOT NULL
),
calendar AS (
  SELECT CAST(d AS DATE) AS date FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) g(d) WHERE span.lo IS NOT NULL
),
per_day AS (
  SELECT CAST("date" AS DATE) AS date, count(*) AS rate_rows, count(DISTINCT eur_usd) AS distinct_rates
  FROM fx_rates GROUP BY 1
)
SELECT c.date, COALESCE(p.rate_rows, 0) AS rate_rows, COALESCE(p.distinct_rates, 0) AS distinct_rates
FROM calendar c LEFT JOIN per_day p ON p.date = c.date
WHERE COALESCE(p.rate_rows, 0) <> 1
