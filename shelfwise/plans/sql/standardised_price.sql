-- Z-score of the whole-number realised price within the SKU's current category.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt),
v AS (SELECT o.* FROM order_lines o, p WHERE o.valid AND o.dt BETWEEN p.start_dt AND p.end_dt),
rc AS (SELECT sku_id, count(*) AS n FROM v WHERE order_ts IS NOT NULL GROUP BY sku_id HAVING count(*) > 2),
rd AS (SELECT DISTINCT user_id, parent_order_id, order_id, sku_id, order_ts, qty, gross, net, valid, shop_id, cid1, cid3, dt FROM v),
own AS (
  SELECT rd.sku_id, CASE WHEN sum(rd.qty) = 0 THEN NULL
                         ELSE CAST(sum(CAST(rd.gross AS DECIMAL(18,2))) AS DOUBLE) / sum(rd.qty) END AS mean_price,
         rc.n AS n_lines
  FROM rd JOIN rc USING (sku_id) GROUP BY rd.sku_id, rc.n
),
pr AS (
  SELECT own.sku_id, CAST(trunc(own.mean_price) AS BIGINT) AS price, snap.cid3
  FROM own JOIN snap USING (sku_id) WHERE own.mean_price IS NOT NULL
),
st AS (SELECT cid3, avg(price) AS mu, stddev_samp(price) AS sd FROM pr GROUP BY cid3)
SELECT cid3, sku_id, price, CASE WHEN sd > 0 THEN (price - mu) / sd END AS z FROM pr JOIN st USING (cid3)
