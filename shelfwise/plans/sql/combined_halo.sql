-- Loyalty halo with the four external components of the latest snapshot, 0 where a SKU has none.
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
fl AS (
  SELECT x.cid3, x.item AS src, y.item AS dst,
         sum((x.g / x.bt) * (y.g / y.bt) * (x.bt + y.bt)) AS flow, sum(x.g) AS src_amount, sum(y.g) AS dst_amount
  FROM ib x JOIN ib y ON x.cid3 = y.cid3 AND x.user_id = y.user_id AND y.bn = x.bn + 1
  GROUP BY ALL
),
el AS (
  SELECT d.cid3, d.item FROM (SELECT cid3, item, basket_day, sum(g) AS g FROM ib GROUP BY ALL) d, p
  GROUP BY d.cid3, d.item, p.start_dt
  HAVING sum(d.g) > 0 AND count(DISTINCT CASE WHEN d.g > 0 THEN ceil((d.basket_day - p.start_dt + 1) / 7) END) >= 1
),
scope AS (
  SELECT DISTINCT fl.cid3, fl.dst AS item FROM fl JOIN el ON el.cid3 = fl.cid3 AND el.item = fl.dst WHERE fl.flow > 0
),
nn AS (SELECT cid3, count(*) AS n FROM scope GROUP BY cid3),
ux AS (SELECT ib.cid3, ib.user_id, ib.item, sum(ib.g) AS x FROM ib JOIN scope USING (cid3, item) GROUP BY ALL),
mu AS (SELECT ux.cid3, ux.user_id, sum(ux.x) / any_value(nn.n) AS mu FROM ux JOIN nn USING (cid3) GROUP BY ALL),
th AS (
  SELECT ux.cid3, ux.user_id,
         sum((ux.x / mu.mu) * ln(ux.x / mu.mu)) / (any_value(nn.n) * ln(any_value(nn.n))) AS theil
  FROM ux JOIN mu USING (cid3, user_id) JOIN nn USING (cid3) WHERE nn.n > 1 GROUP BY ALL
),
comp AS (SELECT *, (1 - 2 * theil) / (2 * theil * theil - 2 * theil + 1) AS comp FROM th),
allpairs AS (
  SELECT x.cid3, x.user_id, x.item AS src, y.item AS dst, x.g AS ga, y.g AS gb, x.bt
  FROM ib x JOIN ib y ON x.cid3 = y.cid3 AND x.user_id = y.user_id AND x.basket_day = y.basket_day AND x.item <> y.item
),
crt AS (
  SELECT a.cid3, a.src, a.dst, sum(2 * a.ga * a.gb / a.bt * c.comp) / sum(a.ga + a.gb) AS cr
  FROM allpairs a JOIN comp c USING (cid3, user_id)
  WHERE (a.cid3, a.src) IN (SELECT cid3, item FROM scope) AND (a.cid3, a.dst) IN (SELECT cid3, item FROM scope)
  GROUP BY ALL
),
na AS (SELECT cid3, item, count(*) AS na FROM ib GROUP BY ALL),
nab AS (SELECT cid3, src, dst, count(*) AS n_ab FROM allpairs GROUP BY ALL),
bign AS (SELECT cid3, count(DISTINCT parent_order_id) AS n FROM l GROUP BY cid3),
lft AS (
  SELECT nab.cid3, nab.src, nab.dst,
         least(0, (1 - power(nab.n_ab * bign.n * 1.0 / (a.na * b.na), 2))
                  / (1 + power(nab.n_ab * bign.n * 1.0 / (a.na * b.na), 2))) AS ci
  FROM nab JOIN bign USING (cid3)
  JOIN na a ON a.cid3 = nab.cid3 AND a.item = nab.src JOIN na b ON b.cid3 = nab.cid3 AND b.item = nab.dst
),
j AS (
  SELECT fl.*, coalesce(crt.cr, 0) AS cr, coalesce(lft.ci, 0) AS ci
  FROM fl LEFT JOIN crt USING (cid3, src, dst) LEFT JOIN lft USING (cid3, src, dst)
),
kept AS (
  SELECT *, flow * (1 + cr) AS entropy_flow, flow * (1 + cr) * (1 + ci) AS final_flow FROM j
  WHERE (cid3, src) IN (SELECT cid3, item FROM scope) AND (cid3, dst) IN (SELECT cid3, item FROM el)
    AND flow > 0 AND flow * (1 + cr) * (1 + ci) > 0
),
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
),
su AS (SELECT DISTINCT cid3, user_id, share FROM aff),
seg AS (
  SELECT cid3, user_id, share, rk AS share_rank,
         CASE WHEN n >= 20 AND rk <= 0.05 * n THEN 'focus' ELSE 'primary' END AS segment
  FROM (SELECT *, rank() OVER (PARTITION BY cid3 ORDER BY share DESC) AS rk,
               count(*) OVER (PARTITION BY cid3) AS n FROM su)
),
ls AS (SELECT h.*, coalesce(s.segment, 'other') AS segment FROM hl h LEFT JOIN seg s USING (cid3, user_id)),
sg AS (
  SELECT cid3, sku_id, segment, CAST(sum(CAST(coalesce(net, 0) AS DECIMAL(18,2))) AS DOUBLE) AS s,
         count(DISTINCT user_id) AS b
  FROM ls GROUP BY ALL
),
ks AS (SELECT DISTINCT cid3, sku_id FROM ls),
sales AS (
  SELECT ks.cid3, ks.sku_id,
         f.s AS focus_sales, f.b AS focus_buyers, f.s / f.b AS focus_avg,
         pr.s AS primary_sales, pr.b AS primary_buyers, pr.s / pr.b AS primary_avg,
         o.s AS other_sales, o.b AS other_buyers, o.s / o.b AS other_avg,
         f.s + pr.s + o.s AS total_sales
  FROM ks
  LEFT JOIN sg f ON f.cid3 = ks.cid3 AND f.sku_id = ks.sku_id AND f.segment = 'focus'
  LEFT JOIN sg pr ON pr.cid3 = ks.cid3 AND pr.sku_id = ks.sku_id AND pr.segment = 'primary'
  LEFT JOIN sg o ON o.cid3 = ks.cid3 AND o.sku_id = ks.sku_id AND o.segment = 'other'
),
osw AS (SELECT cid3, src, dst, final_flow / sum(final_flow) OVER (PARTITION BY cid3, src) AS prob FROM kept),
diag AS (SELECT cid3, src AS sku_id, prob AS diagonal FROM osw WHERE src = dst),
sq AS (
  SELECT sales.cid3, sales.sku_id, sales.total_sales, diag.diagonal, diag.diagonal * diag.diagonal AS sq
  FROM sales LEFT JOIN diag USING (cid3, sku_id)
),
fb AS (
  SELECT cid3, CASE WHEN sum(total_sales) = 0 THEN NULL ELSE sum(sq * total_sales) / sum(total_sales) END AS fb
  FROM sq WHERE sq IS NOT NULL AND total_sales IS NOT NULL GROUP BY cid3
),
lp AS (
  SELECT sq.cid3, sq.sku_id, sq.diagonal, coalesce(sq.sq, fb.fb) AS loss_prob, sq.sq IS NULL AS fallback
  FROM sq LEFT JOIN fb USING (cid3)
),
fa AS (
  SELECT a.cid3, a.user_id, a.sku_id, a.x, a.category_net, a.cover_net, lp.loss_prob, lp.loss_prob * a.x AS d
  FROM aff a JOIN seg s ON s.cid3 = a.cid3 AND s.user_id = a.user_id AND s.segment = 'focus'
  LEFT JOIN lp ON lp.cid3 = a.cid3 AND lp.sku_id = a.sku_id
),
fp AS (SELECT *, CASE WHEN category_net = 0 THEN NULL ELSE d / category_net END AS p FROM fa),
ff AS (SELECT *, p * cover_net + (1 - p) * d AS f FROM fp),
el2 AS (
  SELECT *,
         CASE WHEN sum(x) OVER w = 0 THEN NULL ELSE sum(d) OVER w / sum(x) OVER w END AS m,
         sum(f) OVER w AS sf
  FROM ff WINDOW w AS (PARTITION BY cid3, user_id)
),
ex AS (
  SELECT cid3, user_id, sku_id, x, loss_prob, d, p, f, m,
         m * (CASE WHEN sf = 0 THEN NULL ELSE f / sf END) * cover_net AS expected_loss
  FROM el2
),
al AS (
  SELECT cid3, sku_id, CASE WHEN sum(d) = 0 THEN NULL ELSE sum(expected_loss) / sum(d) END AS alpha
  FROM ex GROUP BY ALL
),
hf AS (
  SELECT sales.*, CASE WHEN al.alpha IS NULL OR isnan(al.alpha) THEN 1.0 ELSE al.alpha END AS alpha
  FROM sales LEFT JOIN al USING (cid3, sku_id)
),
hfo AS (SELECT CASE WHEN snap.cid1 IN ('1100', '1137', '1174', '1211', '1248') THEN 'G' ELSE snap.cid1 END AS cover_id,
       hf.sku_id,
       CASE WHEN hf.alpha > 1 AND hf.focus_sales > 0 AND hf.total_sales > 0
            THEN (hf.alpha * hf.focus_sales + hf.primary_sales + hf.other_sales) / hf.total_sales ELSE 1.0 END AS halo_factor,
       hf.alpha, hf.focus_buyers, hf.focus_sales, hf.focus_avg, hf.primary_buyers, hf.primary_sales, hf.primary_avg,
       hf.other_buyers, hf.other_sales, hf.other_avg, hf.total_sales, snap.cid1, snap.cid2, hf.cid3
FROM hf LEFT JOIN snap USING (sku_id))
SELECT hfo.cid3, hfo.sku_id, hfo.halo_factor AS loyal_halo,
       coalesce(hc.old_user_halo_outside, 0) AS old_user_halo_outside,
       coalesce(hc.old_user_new_halo_within, 0) AS old_user_new_halo_within,
       coalesce(hc.new_user_halo_outside, 0) AS new_user_halo_outside,
       coalesce(hc.new_user_halo_within, 0) AS new_user_halo_within, hfo.cid1, hfo.cid2
FROM hfo LEFT JOIN (SELECT c.* FROM halo_components c, p WHERE c.dt = p.end_dt) hc USING (sku_id)
