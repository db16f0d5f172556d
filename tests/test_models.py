"""What the prediction and selection jobs guarantee, checked on the small tables."""

import threading
from datetime import timedelta

from pyspark.sql import functions as F

import compare
from shelfwise.operators import profit as pm
from shelfwise.plans import decisions, jobs
from shelfwise.plans.run import Run
from shelfwise.sources.storage import read_report


def test_profit_rate_prediction_one_row_per_candidate_observed_wins(spark, data_root):
    root = f"{data_root}/sf0.001"
    out = jobs.profit_rate_prediction(spark, root)
    r = Run(spark, root)
    universe = pm.candidate_universe(r.table("candidates"), r.end)
    observed = pm.observed_profit_rate(r.table("profit_ledger"), r.start, r.end)
    assert out.groupBy("sku_id").count().filter("count > 1").count() == 0
    assert out.join(universe, "sku_id", "left_anti").count() == 0
    obs = out.filter(F.col("source") == "observed").join(observed.select("sku_id", F.col("profit_rate").alias("o")), "sku_id")
    assert obs.filter(F.abs(F.col("profit_rate") - F.col("o")) > 1e-9).count() == 0
    assert obs.count() == universe.join(observed, "sku_id", "left_semi").count()
    assert out.filter((F.col("source") == "predicted")).join(observed, "sku_id", "left_semi").count() == 0


def test_selection_table_one_row_per_candidate(spark, data_root):
    root = f"{data_root}/sf0.001"
    out = jobs.selection_table(spark, root)
    r = Run(spark, root)
    universe = pm.candidate_universe(r.table("candidates"), r.end)
    assert out.count() == universe.count()
    assert out.select("sku_id").distinct().count() == out.count()
    assert out.filter(F.col("final_switching") < 0).count() == 0
    rated = out.filter("web_id = 2 and profit_rate is not null and total_margin is not null")
    assert rated.select("profit_rate").distinct().count() > 1  # predicted one by one, not a channel's mean
    report = read_report(spark, "profit_rate_prediction", root, jobs.FOREST_REPORT).orderBy(F.desc("reported_at")).first()
    assert 0 < report["holdout_mape"] < report["mean_predictor_mape"]


def _training_rows(spark, partitions):
    from pyspark.ml.feature import VectorAssembler

    rows = spark.range(0, 300, 1, partitions).selectExpr("id % 7 AS a", "id * 37 % 101 AS b", "CAST(id % 7 * 3 + id % 5 + 1 AS double) AS label")
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)


SUBCATEGORY_PRODUCTS = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY seq DESC) AS rn FROM candidates WHERE dt = DATE '2026-06-30')
           WHERE rn = 1 AND (status = 3001 OR web_id = 2)),
v AS (SELECT DISTINCT sku_id, attr_value FROM sku_attributes WHERE attr_name = '功能' AND attr_value IS NOT NULL),
s AS (SELECT sku_id, sum(coalesce(net, 0)) AS total, CAST(min(order_ts) AS DATE) AS first_day FROM order_lines
      WHERE valid AND dt BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY sku_id),
f AS (SELECT DISTINCT sku_id, predicted_sales FROM sales_forecast WHERE dt = DATE '2026-06-30')
SELECT u.cid3, v.attr_value AS value, u.sku_id, coalesce(s.total, 0) AS total_net_sales, coalesce(s.first_day, DATE '2025-07-01') AS first_day_of_sale,
       coalesce(f.predicted_sales, 0) AS predicted_sales
FROM u JOIN v USING (sku_id) LEFT JOIN s USING (sku_id) LEFT JOIN f USING (sku_id)"""


def test_subcategory_selection_table(spark, data_root):
    root = f"{data_root}/sf0.001"
    out = decisions.subcategory_selection_table(spark, root).toPandas()
    want = compare.duck(root).execute(SUBCATEGORY_PRODUCTS).df()
    assert not compare.diff(out[want.columns], want)
    assert out["final_switching"].between(0, 1).all() and out["attributes"].notna().all()
    margin = out["profit_rate"] / 100 * out["total_net_sales"]
    assert ((margin - out["total_net_margin"]).abs().fillna(0) < 1e-6).all()
