-- One row per third-level code: the listing with the smallest cid2, then cid1; names trimmed.
WITH p AS (
  SELECT max(dt) AS end_dt,
         CAST(date_trunc('month', max(dt)) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS start_dt
  FROM skus
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY cid3 ORDER BY cid2, cid1, cid2_name, cid1_name, cid3_name) AS rn,
         count(*) OVER (PARTITION BY cid3) AS n
  FROM categories WHERE cid3 IS NOT NULL AND cid3 <> 'NULL'
)
SELECT cid3, trim(cid3_name) AS cid3_name, cid2, trim(cid2_name) AS cid2_name, cid1, trim(cid1_name) AS cid1_name,
       n AS n_listings
FROM r WHERE rn = 1
