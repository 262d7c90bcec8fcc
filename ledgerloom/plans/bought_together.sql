-- For every product the five that share the most baskets with it.
WITH baskets AS (
  SELECT DISTINCT order_id, sku FROM opdb_feed
  WHERE "table" = 'order_items' AND sku IS NOT NULL AND order_id IN (SELECT order_id FROM opdb_feed WHERE "table" = 'orders')
),
popularity AS (SELECT sku, count(*) AS baskets FROM baskets GROUP BY sku),
pairs AS (
  SELECT a.sku, b.sku AS companion_sku, count(*) AS baskets_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku <> b.sku
  GROUP BY a.sku, b.sku
),
best AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY sku ORDER BY baskets_together DESC, companion_sku) <= 5
)
SELECT p.sku, p.companion_sku, p.baskets_together, s.baskets,
       CAST(p.baskets_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (s.baskets * c.baskets) AS lift
FROM best p JOIN popularity s ON s.sku = p.sku JOIN popularity c ON c.sku = p.companion_sku
