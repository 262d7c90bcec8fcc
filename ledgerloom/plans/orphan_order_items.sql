-- Item rows whose order never arrived.
SELECT i.order_id, i.sku, i.quantity, i.unit_price, i.src_file
FROM opdb_feed i
WHERE i."table" = 'order_items'
  AND NOT EXISTS (SELECT 1 FROM opdb_feed o WHERE o."table" = 'orders' AND o.order_id = i.order_id)
