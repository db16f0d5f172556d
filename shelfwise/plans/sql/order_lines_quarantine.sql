-- Lines breaking a validation rule, with the first rule broken.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
)
SELECT * FROM (
  SELECT parent_order_id, order_id, sku_id, user_id, dt,
         CASE WHEN order_ts IS NULL THEN 'no_timestamp'
              WHEN net IS NULL THEN 'no_net'
              WHEN net > gross THEN 'net_above_gross'
              WHEN dt < CAST(order_ts AS DATE) THEN 'dt_before_order' END AS reason
  FROM order_lines
) WHERE reason IS NOT NULL
