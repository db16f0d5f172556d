-- Valid lines loaded within the analysis window.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
)
SELECT o.user_id, o.parent_order_id, o.order_id, o.sku_id, o.order_ts, o.qty, o.gross, o.net, o.valid,
       o.shop_id, o.cid1, o.cid3, o.dt
FROM order_lines o, p WHERE o.valid AND o.dt BETWEEN p.start_dt AND p.end_dt
