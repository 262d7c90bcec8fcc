-- Customer rows of the feed, typed; nothing dropped.
SELECT customer_id, timezone('UTC', CAST(created_at AS TIMESTAMPTZ)) AS created_at, status, country,
       timezone('UTC', CAST(op_ts AS TIMESTAMPTZ)) AS op_ts, src_file
FROM opdb_feed WHERE "table" = 'customers'
