-- Each listed shop's best-selling category and brand, ties kept.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
vs AS (
  SELECT ss.* FROM shop_sales ss, p
  WHERE ss.dt BETWEEN CAST(p.end_dt - INTERVAL 32 DAY AS DATE) AND p.end_dt
    AND ss.shop_id IN (SELECT shop_id FROM shops WHERE listed)
),
vg AS (
  SELECT * FROM (
    SELECT 'cid3' AS mode, cid3 AS group_id, shop_id, CAST(sum(CAST(coalesce(gmv, 0) AS DECIMAL(18,2))) AS DOUBLE) AS gmv
    FROM vs GROUP BY ALL
    UNION ALL
    SELECT 'brand', CAST(brand_id AS VARCHAR), shop_id, CAST(sum(CAST(coalesce(gmv, 0) AS DECIMAL(18,2))) AS DOUBLE)
    FROM vs WHERE brand_id IS NOT NULL GROUP BY ALL
  ) WHERE gmv > 0
),
vr AS (SELECT *, rank() OVER (PARTITION BY mode, group_id ORDER BY gmv DESC) AS gmv_rank FROM vg),
dom AS (SELECT * FROM (SELECT *, max(gmv) OVER (PARTITION BY mode, shop_id) AS top FROM vr) WHERE gmv = top)
SELECT mode, shop_id, group_id, gmv FROM dom
