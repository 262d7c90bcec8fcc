-- Customer versions at 2024-04-15 12:00 UTC.
WITH cust AS (
  SELECT customer_id, status, country, timezone('UTC', CAST(op_ts AS TIMESTAMPTZ)) AS valid_from
  FROM opdb_feed WHERE "table" = 'customers' AND customer_id IS NOT NULL AND op_ts IS NOT NULL
),
cust_versions AS (
  SELECT customer_id, status, country, valid_from FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, valid_from
                                 ORDER BY status NULLS FIRST, country NULLS FIRST) AS rn
    FROM cust) WHERE rn = 1
),
dim_customer AS (
  SELECT customer_id, status, country, valid_from,
         COALESCE(lead(valid_from) OVER w - INTERVAL 1 SECOND, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
         lead(valid_from) OVER w IS NULL AS is_current
  FROM cust_versions
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, status, country, valid_from FROM dim_customer
WHERE TIMESTAMP '2024-04-15 12:00:00' BETWEEN valid_from AND valid_to
