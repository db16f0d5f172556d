-- Complementarity rate of in-scope SKU pairs sharing a basket.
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
scope AS (SELECT DISTINCT cid3, item FROM ib WHERE bn > 1),
nn AS (SELECT cid3, count(*) AS n FROM scope GROUP BY cid3),
ux AS (SELECT ib.cid3, ib.user_id, ib.item, sum(ib.g) AS x FROM ib JOIN scope USING (cid3, item) GROUP BY ALL),
mu AS (SELECT ux.cid3, ux.user_id, sum(ux.x) / any_value(nn.n) AS mu FROM ux JOIN nn USING (cid3) GROUP BY ALL),
th AS (
  SELECT ux.cid3, ux.user_id, any_value(nn.n) AS n_items,
         sum((ux.x / mu.mu) * ln(ux.x / mu.mu)) / (any_value(nn.n) * ln(any_value(nn.n))) AS theil
  FROM ux JOIN mu USING (cid3, user_id) JOIN nn USING (cid3)
  WHERE nn.n > 1 GROUP BY ALL
),
comp AS (SELECT *, (1 - 2 * theil) / (2 * theil * theil - 2 * theil + 1) AS comp FROM th),
pairs AS (
  SELECT x.cid3, x.user_id, x.item AS src, y.item AS dst, x.g AS ga, y.g AS gb, x.bt
  FROM ib x JOIN ib y ON x.cid3 = y.cid3 AND x.user_id = y.user_id AND x.basket_day = y.basket_day AND x.item <> y.item
  WHERE (x.cid3, x.item) IN (SELECT cid3, item FROM scope) AND (y.cid3, y.item) IN (SELECT cid3, item FROM scope)
)
SELECT pairs.cid3, src AS src_sku_id, dst AS dst_sku_id,
       sum(2 * ga * gb / bt * comp.comp) / sum(ga + gb) AS cr
FROM pairs JOIN comp USING (cid3, user_id) GROUP BY ALL
