-- Co-view pair counts within sub-categories of the function attribute.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt),
chan AS (SELECT DISTINCT sku_id FROM snap WHERE channel_code BETWEEN 1 AND 10),
v AS (
  SELECT pv.*, CAST(pv.view_ts AS DATE) AS view_day FROM page_views pv, p
  WHERE pv.dt BETWEEN CAST(p.end_dt - INTERVAL 90 DAY AS DATE) AND p.end_dt
    AND pv.session_id IS NOT NULL AND pv.user_id IS NOT NULL
    AND pv.source IN ('1', '13', '8', '311210') AND pv.sku_id IN (SELECT sku_id FROM chan)
),
mem AS (
  SELECT DISTINCT s.cid3, a.attr_value AS value, a.sku_id
  FROM sku_attributes a JOIN snap s ON a.sku_id = s.sku_id
  WHERE a.attr_name = '功能' AND a.web_id IN (0, 1) AND a.attr_value IS NOT NULL
),
vm AS (SELECT v.user_id, v.session_id, v.source, v.view_day, v.sku_id, mem.cid3 AS sc, mem.value FROM v JOIN mem USING (sku_id)),
pc AS (
  SELECT x.sc AS cid3, x.value, x.sku_id AS src, y.sku_id AS dst, count(*) AS pair_count
  FROM vm x JOIN vm y ON x.sc = y.sc AND x.value = y.value AND x.user_id = y.user_id
                    AND x.session_id = y.session_id AND x.source = y.source AND x.view_day = y.view_day
  GROUP BY ALL
)
SELECT cid3, value, src AS src_sku_id, dst AS dst_sku_id, pair_count,
       pair_count / sum(pair_count) OVER (PARTITION BY cid3, value, src) AS switching_prob
FROM pc
