-- Co-view pair counts per category over all dates.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt),
chan AS (SELECT DISTINCT sku_id FROM snap WHERE channel_code BETWEEN 1 AND 10),
v AS (
  SELECT pv.*, CAST(pv.view_ts AS DATE) AS view_day FROM page_views pv
  WHERE pv.session_id IS NOT NULL AND pv.user_id IS NOT NULL
    AND pv.source IN ('1', '13', '8', '311210') AND pv.sku_id IN (SELECT sku_id FROM chan)
)
SELECT x.cid3, x.sku_id AS src_sku_id, y.sku_id AS dst_sku_id, count(*) AS pair_count
FROM v x JOIN v y ON x.cid3 = y.cid3 AND x.user_id = y.user_id AND x.session_id = y.session_id
                 AND x.source = y.source AND x.view_day = y.view_day
GROUP BY ALL
