-- Co-view pair counts of brands per category from raw view pairs.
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
v AS (
  SELECT pv.*, CAST(pv.view_ts AS DATE) AS view_day FROM page_views pv, p
  WHERE pv.dt BETWEEN CAST(p.end_dt - INTERVAL 90 DAY AS DATE) AND p.end_dt
    AND pv.session_id IS NOT NULL AND pv.user_id IS NOT NULL
    AND pv.source IN ('1', '13', '8', '311210') AND pv.sku_id IN (SELECT sku_id FROM chan)
),
vb AS (SELECT v.*, bm.brand_id FROM v JOIN bm USING (sku_id)),
pc AS (
  SELECT x.cid3, x.brand_id AS src, y.brand_id AS dst, count(*) AS pair_count
  FROM vb x JOIN vb y ON x.cid3 = y.cid3 AND x.user_id = y.user_id AND x.session_id = y.session_id
                    AND x.source = y.source AND x.view_day = y.view_day
  GROUP BY ALL
)
SELECT cid3, src AS src_brand_id, dst AS dst_brand_id, pair_count,
       pair_count / sum(pair_count) OVER (PARTITION BY cid3, src) AS switching_prob
FROM pc
