-- Competitor brand values rewritten to the smallest mapped standard name.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
m AS (
  SELECT competitor_name, min(standard_name) AS std FROM brand_map, p
  WHERE brand_map.dt = p.end_dt AND status = 1 GROUP BY competitor_name
)
SELECT DISTINCT a.sku_id, a.attr_name,
       CASE WHEN a.web_id = 2 AND a.attr_name = '品牌' AND m.std IS NOT NULL THEN m.std ELSE a.attr_value END AS attr_value,
       a.web_id
FROM sku_attributes a LEFT JOIN m ON a.attr_value = m.competitor_name
