-- Lowest exactly matching brand id per own or marketplace SKU.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
m AS (
  SELECT a.sku_id, b.brand_id, b.brand_name
  FROM sku_attributes a JOIN brands b ON a.attr_value = b.brand_name
  WHERE a.attr_name = '品牌' AND a.web_id IN (0, 1)
)
SELECT sku_id, min(brand_id) AS brand_id, arg_min(brand_name, brand_id) AS brand_name,
       count(DISTINCT brand_id) AS n_brands
FROM m GROUP BY sku_id
