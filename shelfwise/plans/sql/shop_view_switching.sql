-- Co-view pair counts of listed shops over visits keyed without the user.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
sv AS (
  SELECT pv.*, CAST(pv.view_ts AS DATE) AS view_day FROM page_views pv, p
  WHERE pv.dt BETWEEN CAST(p.end_dt - INTERVAL 90 DAY AS DATE) AND p.end_dt AND pv.session_id IS NOT NULL
    AND pv.source IN ('1', '13', '8', '311210') AND pv.shop_id IN (SELECT shop_id FROM shops WHERE listed)
),
pc AS (
  SELECT x.shop_id AS src, y.shop_id AS dst, count(*) AS pair_count
  FROM sv x JOIN sv y ON x.session_id = y.session_id AND x.source = y.source AND x.view_day = y.view_day
                    AND x.cid3 = y.cid3
  GROUP BY ALL
),
url AS (SELECT shop_id, max(shop_url) AS shop_url FROM shops GROUP BY shop_id)
SELECT pc.src AS src_shop_id, pc.dst AS dst_shop_id, a.shop_url AS src_shop_url, b.shop_url AS dst_shop_url,
       pair_count, sum(pair_count) OVER (PARTITION BY src) AS src_total,
       pair_count / sum(pair_count) OVER (PARTITION BY src) AS switching_prob
FROM pc LEFT JOIN url a ON a.shop_id = pc.src LEFT JOIN url b ON b.shop_id = pc.dst
