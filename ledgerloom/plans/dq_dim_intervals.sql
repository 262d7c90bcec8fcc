-- Interval health of both dimensions (pairwise, for small tables).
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
cur AS (
  SELECT 'dim_customer' AS dimension, count(*) FILTER (WHERE n <> 1) AS failures
  FROM (SELECT customer_id, count(*) FILTER (WHERE is_current) AS n FROM dim_customer GROUP BY customer_id)
  UNION ALL
  SELECT 'dim_product', count(*) FILTER (WHERE n <> 1)
  FROM (SELECT sku, count(*) FILTER (WHERE is_current) AS n FROM dim_product GROUP BY sku)
),
ovl AS (
  SELECT 'dim_customer' AS dimension, count(*) AS failures
  FROM dim_customer a JOIN dim_customer b
    ON a.customer_id = b.customer_id AND a.valid_from < b.valid_from
   AND a.valid_to >= a.valid_from AND b.valid_to >= b.valid_from
   AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to
  UNION ALL
  SELECT 'dim_product', count(*)
  FROM dim_product a JOIN dim_product b
    ON a.sku = b.sku AND a.valid_from < b.valid_from
   AND a.valid_to >= a.valid_from AND b.valid_to >= b.valid_from
   AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to
),
inv AS (
  SELECT 'dim_customer' AS dimension, count(*) FILTER (WHERE valid_to < valid_from) AS failures FROM dim_customer
  UNION ALL
  SELECT 'dim_product', count(*) FILTER (WHERE valid_to < valid_from) FROM dim_product
)
SELECT dimension, 'current_not_one' AS "check", failures FROM cur
UNION ALL SELECT dimension, 'overlap', failures FROM ovl
UNION ALL SELECT dimension, 'inverted', failures FROM inv
