-- Customers of each week's cohort who order again in later weeks.
WITH placed AS (
  SELECT customer_id, CAST(date_trunc('week', timezone('UTC', to_timestamp(order_timestamp))) AS DATE) AS week,
         CASE WHEN currency = 'EUR' THEN CAST(CAST(total_amount AS DECIMAL(22,9)) * CAST(eur_usd AS DECIMAL(15,9)) AS DECIMAL(38,9))
              ELSE CAST(total_amount AS DECIMAL(38,9)) END AS usd
  FROM opdb_feed LEFT JOIN fx_rates ON CAST(fx_rates.date AS DATE) = CAST(timezone('UTC', to_timestamp(order_timestamp)) AS DATE)
  WHERE "table" = 'orders' AND status <> 'cancelled' AND customer_id IS NOT NULL AND order_timestamp IS NOT NULL
),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM placed GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS BIGINT) AS week_no, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / any_value(size) AS retention, sum(usd) AS gmv_usd
FROM placed JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2
