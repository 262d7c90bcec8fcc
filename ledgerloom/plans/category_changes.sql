-- Category changes between consecutive versions.
WITH prod AS (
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
steps AS (
  SELECT sku, valid_from, category, lag(category) OVER w AS old_category, row_number() OVER w AS rn
  FROM dim_product WINDOW w AS (PARTITION BY sku ORDER BY valid_from)
)
SELECT sku, valid_from AS changed_on, old_category, category AS new_category
FROM steps WHERE rn > 1 AND old_category IS DISTINCT FROM category
