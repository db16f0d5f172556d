-- Views per visit and SKU over the 91 days before the run date.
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
)
SELECT cid3, user_id, session_id, source, view_day, sku_id, count(*) AS views FROM v GROUP BY ALL
