-- SKUs with at least floor(k/2)+1 of their category's k attribute names.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt),
cat AS (
  SELECT sku_id, cid3 FROM snap
  UNION ALL
  SELECT sku_id, arg_max(cid3, seq) FROM candidates
  WHERE sku_id NOT IN (SELECT sku_id FROM snap) GROUP BY sku_id
),
a AS (
  SELECT DISTINCT a.sku_id, a.attr_name, cat.cid3 FROM sku_attributes a JOIN cat USING (sku_id)
  WHERE a.attr_value IS NOT NULL
),
k AS (SELECT cid3, count(DISTINCT attr_name) AS k FROM a GROUP BY cid3),
n AS (SELECT cid3, sku_id, count(*) AS n_attrs FROM a GROUP BY cid3, sku_id)
SELECT n.cid3, n.sku_id, n.n_attrs, k.k FROM n JOIN k USING (cid3)
WHERE n.n_attrs >= floor(k.k / 2) + 1
