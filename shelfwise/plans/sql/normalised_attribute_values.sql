-- Normalised form of each distinct raw attribute value.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
)
SELECT DISTINCT sku_id, attr_name, attr_value, split_part(regexp_replace(CASE WHEN attr_value = '其他' THEN '其它' ELSE attr_value END, '(?s)^.*#\$', ''), '/', 1) AS value
FROM sku_attributes WHERE attr_value IS NOT NULL
