-- Whole-number price per attribute SKU: realised if own, newest listed if competitor.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
v AS (SELECT o.* FROM order_lines o, p WHERE o.valid AND o.dt BETWEEN p.start_dt AND p.end_dt),
rc AS (SELECT sku_id, count(*) AS n FROM v WHERE order_ts IS NOT NULL GROUP BY sku_id HAVING count(*) > 2),
rd AS (SELECT DISTINCT user_id, parent_order_id, order_id, sku_id, order_ts, qty, gross, net, valid, shop_id, cid1, cid3, dt FROM v),
own AS (
  SELECT rd.sku_id, CASE WHEN sum(rd.qty) = 0 THEN NULL
                         ELSE CAST(sum(CAST(rd.gross AS DECIMAL(18,2))) AS DOUBLE) / sum(rd.qty) END AS mean_price,
         rc.n AS n_lines
  FROM rd JOIN rc USING (sku_id) GROUP BY rd.sku_id, rc.n
),
comp AS (
  SELECT sku_id, arg_max(price, seq) AS price FROM candidates WHERE web_id = 2 AND price IS NOT NULL GROUP BY sku_id
),
pr AS (
  SELECT sku_id, mean_price AS price FROM own WHERE mean_price IS NOT NULL
  UNION ALL
  SELECT sku_id, price FROM comp WHERE sku_id NOT IN (SELECT sku_id FROM own WHERE mean_price IS NOT NULL)
),
wb AS (SELECT sku_id, max(web_id) AS web_id FROM sku_attributes GROUP BY sku_id)
SELECT wb.sku_id, wb.web_id, CAST(trunc(pr.price) AS BIGINT) AS price FROM wb JOIN pr USING (sku_id)
