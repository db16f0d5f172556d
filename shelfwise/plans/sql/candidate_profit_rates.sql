-- Observed profit rate per candidate, else its channel mean.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
u AS (
  SELECT sku_id, web_id, sku_name, cid3, price, status FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.sku_id ORDER BY c.seq DESC) AS rn
    FROM candidates c, p WHERE c.dt = p.end_dt
  ) WHERE rn = 1 AND (status = 3001 OR web_id = 2)
),
obs AS (
  SELECT sku_id, avg(100 * net_profit / gmv) AS profit_rate, count(*) AS n_rows
  FROM profit_ledger, p
  WHERE dt BETWEEN p.start_dt AND p.end_dt AND gmv <> 0 AND net_profit IS NOT NULL GROUP BY sku_id
),
j AS (SELECT u.sku_id, u.web_id, obs.profit_rate AS r FROM u LEFT JOIN obs USING (sku_id)),
m AS (SELECT web_id, avg(r) AS mr FROM j GROUP BY web_id)
SELECT j.sku_id, j.web_id, coalesce(j.r, m.mr) AS profit_rate, j.r IS NULL AS imputed
FROM j JOIN m USING (web_id)
