-- Share of a shop's matched SPUs matched at each other shop, newest snapshot.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
sm AS (
  SELECT DISTINCT * FROM (
    SELECT dt, sku_id_1, spu_id_1, shop_id_1, shop_name_1, sku_id_2, spu_id_2, shop_id_2, shop_name_2 FROM sku_matches
    UNION ALL
    SELECT dt, sku_id_2, spu_id_2, shop_id_2, shop_name_2, sku_id_1, spu_id_1, shop_id_1, shop_name_1 FROM sku_matches
  ) WHERE dt = (SELECT max(dt) FROM sku_matches)
),
mt AS (SELECT shop_id_1, shop_id_2, count(DISTINCT spu_id_1) AS matched_spus FROM sm GROUP BY ALL),
tt AS (SELECT shop_id_1, count(DISTINCT spu_id_1) AS total_spus FROM sm GROUP BY ALL),
url AS (SELECT shop_id, max(shop_url) AS shop_url FROM shops GROUP BY shop_id)
SELECT mt.shop_id_1, mt.shop_id_2, a.shop_url AS shop_url_1, b.shop_url AS shop_url_2, matched_spus, total_spus,
       matched_spus * 1.0 / total_spus AS overlap
FROM mt JOIN tt USING (shop_id_1) LEFT JOIN url a ON a.shop_id = mt.shop_id_1 LEFT JOIN url b ON b.shop_id = mt.shop_id_2
