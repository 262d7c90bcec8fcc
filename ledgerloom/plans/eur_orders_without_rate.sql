-- EUR orders whose order day has no rate.
SELECT o.order_id, timezone('UTC', to_timestamp(o.order_timestamp)) AS order_ts, o.total_amount, o.src_file
FROM opdb_feed o
WHERE o."table" = 'orders' AND o.currency = 'EUR'
  AND NOT EXISTS (SELECT 1 FROM fx_rates r
                  WHERE CAST(r."date" AS DATE) = CAST(timezone('UTC', to_timestamp(o.order_timestamp)) AS DATE))
