-- Raw next-basket flow between brands with probabilities per source.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt),
chan AS (SELECT DISTINCT sku_id FROM snap WHERE channel_code BETWEEN 1 AND 10),
bm AS (
  SELECT a.sku_id, min(b.brand_id) AS brand_id
  FROM sku_attributes a JOIN brands b ON a.attr_value = b.brand_name
  WHERE a.attr_name = '品牌' AND a.web_id IN (0, 1)
  GROUP BY a.sku_id
),
l AS (
  SELECT o.* FROM order_lines o, p
  WHERE o.valid AND o.dt BETWEEN p.start_dt AND p.end_dt AND o.user_id <> -1 AND o.qty > 0 AND o.gross > 0
    AND o.order_ts IS NOT NULL AND o.sku_id IN (SELECT sku_id FROM chan)
),
it AS (
  SELECT cid3, user_id, CAST(order_ts AS DATE) AS basket_day, bm.brand_id AS item, sum(qty) AS units,
         CAST(sum(CAST(gross AS DECIMAL(18,2))) AS DOUBLE) AS g
  FROM l JOIN bm USING (sku_id) GROUP BY ALL
),
ib AS (
  SELECT *, sum(g) OVER (PARTITION BY cid3, user_id, basket_day) AS bt,
         dense_rank() OVER (PARTITION BY cid3, user_id ORDER BY basket_day) AS bn
  FROM it
),
f AS (
  SELECT x.cid3, x.item AS src, y.item AS dst, sum((x.g / x.bt) * (y.g / y.bt) * (x.bt + y.bt)) AS flow
  FROM ib x JOIN ib y ON x.cid3 = y.cid3 AND x.user_id = y.user_id AND y.bn = x.bn + 1
  GROUP BY ALL
),
sc AS (SELECT DISTINCT cid3, dst AS item FROM f WHERE flow > 0),
k AS (SELECT f.* FROM f JOIN sc ON f.cid3 = sc.cid3 AND f.src = sc.item WHERE f.flow > 0)
SELECT cid3, src AS src_brand_id, dst AS dst_brand_id, flow,
       flow / sum(flow) OVER (PARTITION BY cid3, src) AS switching_prob
FROM k
