-- Item rows of the feed with the exact line amount.
WITH items AS (
  SELECT order_id, sku, quantity, CAST(unit_price AS DECIMAL(38,9)) AS unit_price,
         CAST(CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,9)) AS DECIMAL(38,9)) AS line_amount, src_file
  FROM opdb_feed WHERE "table" = 'order_items'
)
SELECT order_id, sku, quantity, unit_price, line_amount, src_file FROM items
