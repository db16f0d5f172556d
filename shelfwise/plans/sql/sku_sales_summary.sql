-- Total and average daily net sales since the first sale, and a 30-day run-rate forecast.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
v AS (
  SELECT o.sku_id, o.net, CAST(o.order_ts AS DATE) AS day FROM order_lines o, p
  WHERE o.valid AND o.order_ts IS NOT NULL AND CAST(o.order_ts AS DATE) BETWEEN p.start_dt AND p.end_dt
),
per AS (
  SELECT v.sku_id, p.end_dt, CAST(sum(CAST(coalesce(v.net, 0) AS DECIMAL(18,2))) AS DOUBLE) AS total, min(v.day) AS first_day,
         CAST(sum(CASE WHEN v.day >= p.end_dt - 27 THEN CAST(coalesce(v.net, 0) AS DECIMAL(18,2)) ELSE 0 END) AS DOUBLE) AS recent
  FROM v, p GROUP BY v.sku_id, p.end_dt
)
SELECT sku_id, total / (end_dt - first_day + 1) AS average_net_sales, total AS total_net_sales,
       first_day AS first_day_of_sale, recent / least(end_dt - first_day + 1, 28) * 30 AS predicted_sales
FROM per
