-- Core users' spend, baskets and orders per SKU and category share of cover spend.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt),
hl AS (
  SELECT user_id, parent_order_id, sku_id, order_id, order_ts, net, cid1, cid2, cid3,
         CASE WHEN cid1 IN ('1100', '1137', '1174', '1211', '1248') THEN 'G' ELSE cid1 END AS cover_id
  FROM (
    SELECT o.user_id, o.parent_order_id, o.sku_id, o.order_id, o.order_ts, o.net, s.cid1, s.cid2, s.cid3,
           row_number() OVER (PARTITION BY o.user_id, o.parent_order_id, o.sku_id, o.order_id, o.order_ts
                              ORDER BY o.net DESC NULLS LAST) AS rn
    FROM order_lines o JOIN snap s ON o.sku_id = s.sku_id, p
    WHERE o.valid AND o.shop_id IS NULL AND o.order_ts IS NOT NULL
      AND CAST(o.order_ts AS DATE) BETWEEN p.start_dt AND p.end_dt
  ) WHERE rn = 1
),
tt AS (SELECT cover_id, user_id, sum(CAST(coalesce(net, 0) AS DECIMAL(18,2))) AS t FROM hl GROUP BY ALL),
rr AS (SELECT *, sum(t) OVER (PARTITION BY cover_id ORDER BY t DESC, user_id ROWS UNBOUNDED PRECEDING) AS run FROM tt),
cc AS (
  SELECT cover_id, user_id, CAST(t AS DOUBLE) AS total_net,
         CAST(run AS DOUBLE) / CAST(max(run) OVER (PARTITION BY cover_id) AS DOUBLE) AS cum_share
  FROM rr
),
core AS (SELECT cover_id, user_id, total_net FROM cc WHERE cum_share <= 0.8),
ax AS (
  SELECT h.cid3, h.user_id, h.sku_id, sum(CAST(coalesce(h.net, 0) AS DECIMAL(18,2))) AS x,
         count(DISTINCT h.parent_order_id) AS n_baskets, count(DISTINCT h.order_id) AS n_orders,
         any_value(c.total_net) AS cover_net
  FROM hl h JOIN core c ON h.cover_id = c.cover_id AND h.user_id = c.user_id
  GROUP BY ALL
),
aff AS (
  SELECT cid3, user_id, sku_id, CAST(x AS DOUBLE) AS x, n_baskets, n_orders,
         CAST(sum(x) OVER (PARTITION BY cid3, user_id) AS DOUBLE) AS category_net, cover_net,
         CASE WHEN cover_net = 0 THEN NULL
              ELSE CAST(sum(x) OVER (PARTITION BY cid3, user_id) AS DOUBLE) / cover_net END AS share
  FROM ax
)
SELECT * FROM aff
