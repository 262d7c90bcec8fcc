-- Products put into carts within 14 days and not ordered since by the same customer.
WITH copies AS (SELECT *, timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS ts_utc FROM web_events),
carts AS (
  SELECT customer_id, sku, count(*) AS adds, max(ts_utc) AS cart_ts FROM (
    SELECT * FROM copies
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts_utc NULLS FIRST, load_day NULLS FIRST, customer_id NULLS FIRST,
                                                             event NULLS FIRST, sku NULLS FIRST, device NULLS FIRST) = 1
  ) WHERE event = 'add_to_cart' AND customer_id IS NOT NULL AND sku IS NOT NULL AND ts_utc >= TIMESTAMP '2024-04-16 00:00:00'
  GROUP BY ALL
)
SELECT * FROM carts c WHERE NOT EXISTS (
  SELECT 1 FROM opdb_feed o JOIN opdb_feed i ON i.order_id = o.order_id AND i."table" = 'order_items' AND o."table" = 'orders'
  WHERE o.customer_id = c.customer_id AND i.sku = c.sku AND o.status <> 'cancelled' AND timezone('UTC', to_timestamp(o.order_timestamp)) >= c.cart_ts
)
