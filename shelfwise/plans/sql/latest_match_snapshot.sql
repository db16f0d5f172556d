-- Match rows of the newest snapshot date.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
)
SELECT dt, sku_id_1, spu_id_1, shop_id_1, shop_name_1, sku_id_2, spu_id_2, shop_id_2, shop_name_2
FROM sku_matches WHERE dt = (SELECT max(dt) FROM sku_matches)
