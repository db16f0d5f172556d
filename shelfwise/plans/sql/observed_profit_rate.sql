-- Mean of row profit percentages per SKU.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
obs AS (
  SELECT sku_id, avg(100 * net_profit / gmv) AS profit_rate, count(*) AS n_rows
  FROM profit_ledger, p
  WHERE dt BETWEEN p.start_dt AND p.end_dt AND gmv <> 0 AND net_profit IS NOT NULL GROUP BY sku_id
)
SELECT * FROM obs
