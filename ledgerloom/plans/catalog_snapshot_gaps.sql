-- Days without a catalog snapshot between the first and last snapshot day.
WITH days AS (SELECT DISTINCT CAST(snapshot_date AS DATE) AS day FROM catalog_snapshots WHERE snapshot_date IS NOT NULL),
nxt AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM days)
SELECT CAST(g.d AS DATE) AS date, CAST(day + INTERVAL 1 DAY AS DATE) AS gap_start
FROM nxt, generate_series(day + INTERVAL 1 DAY, next_day - INTERVAL 1 DAY, INTERVAL 1 DAY) g(d)
WHERE next_day - day > 1
