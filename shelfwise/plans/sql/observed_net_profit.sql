-- Mean net profit per ledger row per SKU.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
)
SELECT sku_id, avg(net_profit) AS net_profit, count(net_profit) AS n_rows
FROM profit_ledger, p WHERE dt BETWEEN p.start_dt AND p.end_dt
GROUP BY sku_id HAVING count(net_profit) > 0
