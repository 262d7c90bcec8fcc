-- Customers per day whose status went from active to blocked.
WITH versions AS (
  SELECT customer_id, timezone('UTC', CAST(op_ts AS TIMESTAMPTZ)) AS since, status FROM opdb_feed
  WHERE "table" = 'customers' AND customer_id IS NOT NULL AND op_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(op_ts AS TIMESTAMPTZ) ORDER BY status NULLS FIRST) = 1
),
steps AS (SELECT *, lag(status) OVER (PARTITION BY customer_id ORDER BY since) AS before FROM versions)
SELECT CAST(since AS DATE) AS date, count(DISTINCT customer_id) AS customers FROM steps WHERE status = 'blocked' AND before = 'active' GROUP BY 1
