-- Known users with 2 to 50 distinct parent orders per category.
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
)
SELECT cid3, user_id, count(DISTINCT parent_order_id) AS n_orders FROM cl WHERE user_id <> -1
GROUP BY cid3, user_id HAVING count(DISTINCT parent_order_id) BETWEEN 2 AND 50
