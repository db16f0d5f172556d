-- Newest candidate row per SKU at the run date, active own or competitor.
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
)
SELECT * FROM u
