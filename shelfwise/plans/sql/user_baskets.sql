-- Baskets numbered by day per user and category with item amounts and totals.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt),
chan AS (SELECT DISTINCT sku_id FROM snap WHERE channel_code BETWEEN 1 AND 10),
l AS (
  SELECT o.* FROM order_lines o, p
  WHERE o.valid AND o.dt BETWEEN p.start_dt AND p.end_dt AND o.user_id <> -1 AND o.qty > 0 AND o.gross > 0
    AND o.order_ts IS NOT NULL AND o.sku_id IN (SELECT sku_id FROM chan)
),
it AS (
  SELECT cid3, user_id, CAST(order_ts AS DATE) AS basket_day, sku_id AS item, sum(qty) AS units,
         CAST(sum(CAST(gross AS DECIMAL(18,2))) AS DOUBLE) AS g
  FROM l GROUP BY ALL
),
ib AS (
  SELECT *, sum(g) OVER (PARTITION BY cid3, user_id, basket_day) AS bt,
         dense_rank() OVER (PARTITION BY cid3, user_id ORDER BY basket_day) AS bn
  FROM it
)
SELECT cid3, user_id, bn AS basket_no, item AS sku_id, basket_day, units, g AS gross, bt AS basket_gross FROM ib
