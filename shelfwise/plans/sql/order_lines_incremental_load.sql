-- Every distinct order line once.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
)
SELECT DISTINCT user_id, parent_order_id, order_id, sku_id, order_ts, qty, gross, net, valid, shop_id, cid1, cid3, dt
FROM order_lines
