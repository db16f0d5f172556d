-- Channel of each SKU of the newest catalogue snapshot.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt)
SELECT sku_id, channel_code,
       CASE WHEN channel_code = 10 THEN 'self' WHEN channel_code BETWEEN 1 AND 9 THEN 'pop' ELSE 'other' END AS channel,
       spu_id, shop_id, status, cid1, cid2, cid3
FROM snap
