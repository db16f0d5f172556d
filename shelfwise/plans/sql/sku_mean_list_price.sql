-- Mean of every non-null listed price of current SKUs.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt)
SELECT sku_id, avg(price) AS mean_price, count(price) AS n_prices
FROM candidates WHERE price IS NOT NULL AND sku_id IN (SELECT sku_id FROM snap)
GROUP BY sku_id
