-- Lift of SKU pairs sharing a basket and the damping derived from it.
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
),
na AS (SELECT cid3, item, count(*) AS na FROM ib GROUP BY ALL),
nab AS (
  SELECT x.cid3, x.item AS src, y.item AS dst, count(*) AS n_ab
  FROM ib x JOIN ib y ON x.cid3 = y.cid3 AND x.user_id = y.user_id AND x.basket_day = y.basket_day AND x.item <> y.item
  GROUP BY ALL
),
bign AS (SELECT cid3, count(DISTINCT parent_order_id) AS n FROM l GROUP BY cid3),
lf AS (
  SELECT nab.cid3, nab.src, nab.dst, nab.n_ab, nab.n_ab * bign.n * 1.0 / (a.na * b.na) AS lift
  FROM nab JOIN bign USING (cid3)
  JOIN na a ON a.cid3 = nab.cid3 AND a.item = nab.src
  JOIN na b ON b.cid3 = nab.cid3 AND b.item = nab.dst
)
SELECT cid3, src AS src_sku_id, dst AS dst_sku_id, n_ab, lift,
       least(0, (1 - lift * lift) / (1 + lift * lift)) AS ci
FROM lf
