-- SKUs of each sub-category (cid3, value of the function attribute).
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt)
SELECT DISTINCT s.cid3, a.attr_value, a.sku_id
FROM sku_attributes a JOIN snap s ON a.sku_id = s.sku_id
WHERE a.attr_name = '功能' AND a.web_id IN (0, 1) AND a.attr_value IS NOT NULL
