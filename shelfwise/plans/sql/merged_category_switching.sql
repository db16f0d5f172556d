-- Order-to-order SKU switching with each second-level category's third-level ones joined.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt),
chan AS (SELECT DISTINCT sku_id FROM snap WHERE channel_code BETWEEN 1 AND 10),
tree AS (
  SELECT cid1, cid2, cid3, trim(cid3_name) AS cid3_name
  FROM (SELECT *, row_number() OVER (PARTITION BY cid3 ORDER BY cid2, cid1, cid2_name, cid1_name, cid3_name) AS rn
        FROM categories WHERE cid3 <> 'NULL') WHERE rn = 1
),
joint AS (
  SELECT cid1, cid2, min(cid3) AS joint, string_agg(cid3, '-' ORDER BY cid3) AS merged_cid3,
         string_agg(cid3_name, '-' ORDER BY cid3) AS merged_name
  FROM tree GROUP BY cid1, cid2
),
member AS (SELECT tree.cid3 AS member, joint.* FROM tree JOIN joint USING (cid1, cid2)),
l AS (
  SELECT o.* REPLACE (m.joint AS cid3) FROM order_lines o JOIN member m ON o.cid3 = m.member, p
  WHERE o.valid AND o.dt BETWEEN p.start_dt AND p.end_dt AND o.user_id <> -1 AND o.qty > 0 AND o.gross > 0
    AND o.order_ts IS NOT NULL AND o.sku_id IN (SELECT sku_id FROM chan)
),
it AS (
  SELECT cid3, user_id, order_ts, parent_order_id, sku_id AS item, sum(qty) AS units,
         CAST(sum(CAST(gross AS DECIMAL(18,2))) AS DOUBLE) AS g
  FROM l GROUP BY ALL
),
ib AS (
  SELECT *, sum(g) OVER (PARTITION BY cid3, user_id, order_ts, parent_order_id) AS bt,
         dense_rank() OVER (PARTITION BY cid3, user_id ORDER BY order_ts, parent_order_id) AS bn
  FROM it
),
fl AS (
  SELECT x.cid3, x.item AS src, y.item AS dst,
         sum((x.g / x.bt) * (y.g / y.bt) * (x.bt + y.bt)) AS flow, sum(x.g) AS src_amount, sum(y.g) AS dst_amount
  FROM ib x JOIN ib y ON x.cid3 = y.cid3 AND x.user_id = y.user_id AND y.bn = x.bn + 1
  GROUP BY ALL
),
scope AS (
  SELECT DISTINCT cid3, dst AS item FROM fl WHERE flow > 0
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
  FROM ib x JOIN ib y ON x.cid3 = y.cid3 AND x.user_id = y.user_id AND x.bn = y.bn AND x.item <> y.item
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
  WHERE (cid3, src) IN (SELECT cid3, item FROM scope) AND (cid3, dst) IN (SELECT cid3, item FROM scope)
    AND flow > 0 AND flow * (1 + cr) * (1 + ci) > 0
)
SELECT j2.cid1, j2.cid2, j2.merged_cid3, j2.merged_name, src AS src_sku_id, dst AS dst_sku_id, flow, cr, ci, final_flow,
       final_flow / sum(final_flow) OVER (PARTITION BY kept.cid3, src) AS switching_prob
FROM kept JOIN joint j2 ON j2.joint = kept.cid3
