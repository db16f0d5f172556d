-- SKUs with positive gross and at least four selling weeks counted from the window start.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt),
chan AS (SELECT DISTINCT sku_id FROM snap WHERE channel_code BETWEEN 1 AND 10),
cl AS (
  SELECT o.* FROM order_lines o, p
  WHERE o.valid AND o.dt BETWEEN p.start_dt AND p.end_dt AND o.sku_id IN (SELECT sku_id FROM chan)
),
d AS (
  SELECT cid3, sku_id, CAST(order_ts AS DATE) AS day, sum(CAST(gross AS DECIMAL(18,2))) AS g
  FROM cl WHERE order_ts IS NOT NULL GROUP BY ALL
)
SELECT cid3, sku_id, CAST(sum(g) AS DOUBLE) AS total_gross,
       count(DISTINCT CASE WHEN g > 0 THEN ceil((day - p.start_dt + 1) / 7) END) AS selling_weeks
FROM d, p GROUP BY cid3, sku_id
HAVING sum(g) > 0 AND count(DISTINCT CASE WHEN g > 0 THEN ceil((day - p.start_dt + 1) / 7) END) >= 4
