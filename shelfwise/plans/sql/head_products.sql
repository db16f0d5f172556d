-- SKUs within the top 80% of category units, ordered by units then id.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
snap AS (SELECT DISTINCT s.sku_id, s.channel_code, s.spu_id, s.shop_id, s.status, s.cid1, s.cid2, s.cid3
  FROM skus s, p WHERE s.dt = p.end_dt),
chan AS (SELECT DISTINCT sku_id FROM snap WHERE channel_code BETWEEN 1 AND 10),
cl AS (
  SELECT o.* FROM order_lines o, p
  WHERE o.valid AND o.dt BETWEEN p.start_dt AND p.end_dt AND o.sku_id IN (SELECT sku_id FROM chan)
),
un AS (SELECT cid3, sku_id, sum(qty) AS units FROM cl GROUP BY ALL),
r AS (
  SELECT *, sum(units) OVER (PARTITION BY cid3 ORDER BY units DESC, sku_id ROWS UNBOUNDED PRECEDING)
            / sum(units) OVER (PARTITION BY cid3) AS cum_share
  FROM un
)
SELECT cid3, sku_id, units, cum_share FROM r WHERE cum_share <= 0.8
