-- Dense zero-based code of each normalised value per category and attribute.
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
vv AS (
  SELECT DISTINCT cat.cid3, a.attr_name, split_part(regexp_replace(CASE WHEN a.attr_value = '其他' THEN '其它' ELSE a.attr_value END, '(?s)^.*#\$', ''), '/', 1) AS value
  FROM sku_attributes a JOIN cat USING (sku_id) WHERE a.attr_value IS NOT NULL
)
SELECT cid3, attr_name, value, dense_rank() OVER (PARTITION BY cid3, attr_name ORDER BY value) - 1 AS code FROM vv
