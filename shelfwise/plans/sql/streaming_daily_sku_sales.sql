-- Daily per-SKU sales over all valid timestamped lines.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
)
SELECT sku_id, CAST(order_ts AS DATE) AS order_day, count(*) AS lines, sum(qty) AS units, sum(gross) AS gross,
       sum(net) AS net
FROM order_lines WHERE valid AND order_ts IS NOT NULL GROUP BY ALL
