-- Ledger rows fit for training with their rate.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
tr AS (
  SELECT sku_id, cid3, dt, 100 * net_profit / gmv AS rate FROM profit_ledger, p
  WHERE dt BETWEEN p.start_dt AND p.end_dt AND gmv > 1 AND net_profit IS NOT NULL
    AND net_profit < gmv AND net_profit <> 0
)
SELECT * FROM tr
