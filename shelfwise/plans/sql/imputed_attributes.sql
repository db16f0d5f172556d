-- Greatest value per SKU and name; gaps filled by brand placeholder, mode or other placeholder.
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
a AS (SELECT a.*, cat.cid3 FROM sku_attributes a JOIN cat USING (sku_id)),
sk AS (SELECT DISTINCT cid3, sku_id FROM a),
nm AS (SELECT DISTINCT cid3, attr_name FROM a),
pr AS (SELECT cid3, sku_id, attr_name, max(attr_value) AS v FROM a GROUP BY ALL),
n AS (SELECT cid3, count(*) AS n FROM sk GROUP BY cid3),
hv AS (SELECT cid3, attr_name, count(*) AS h FROM pr WHERE v IS NOT NULL GROUP BY ALL),
md AS (
  SELECT cid3, attr_name, v FROM (
    SELECT cid3, attr_name, v, row_number() OVER (PARTITION BY cid3, attr_name ORDER BY c DESC, v) AS rn
    FROM (SELECT cid3, attr_name, v, count(*) AS c FROM pr WHERE v IS NOT NULL GROUP BY ALL)
  ) WHERE rn = 1
)
SELECT sk.cid3, sk.sku_id, nm.attr_name,
       coalesce(pr.v, CASE WHEN nm.attr_name = '品牌' THEN '缺失'
                           WHEN (n.n - coalesce(hv.h, 0)) * 1.0 / n.n < 0.25 THEN md.v
                           ELSE '其它' END) AS value,
       pr.v IS NULL AS imputed
FROM sk JOIN nm USING (cid3) JOIN n USING (cid3)
LEFT JOIN pr ON pr.cid3 = sk.cid3 AND pr.sku_id = sk.sku_id AND pr.attr_name = nm.attr_name
LEFT JOIN hv ON hv.cid3 = sk.cid3 AND hv.attr_name = nm.attr_name
LEFT JOIN md ON md.cid3 = sk.cid3 AND md.attr_name = nm.attr_name
