import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import halo as ha
from shelfwise.operators.ranking import ordered_running_total


def test_core_share_uses_peak_running_sum(spark):
    lines = spark.createDataFrame([("G", u, float(x)) for u, x in [(1, 60), (2, 25), (3, 15), (4, -20)]],
                                  "cover_id string, user_id long, net double")
    got = {r["user_id"]: (r["cum_share"], r["core"]) for r in ha.core_customers(lines).collect()}
    assert got[1] == (pytest.approx(0.6), True)
    assert got[2] == (pytest.approx(0.85), False)
    assert got[3] == (pytest.approx(1.0), False)
    assert got[4] == (pytest.approx(0.8), True)


def test_bucketed_order_statistics_equal_plain_windows(spark):
    rnd = random.Random(7)
    rows = [(f"p{rnd.randint(0, 2)}", i, float(rnd.choice([-5, 0, 1, 2, 2, 3, 10, 40, rnd.randint(-9, 99)])))
            for i in range(600)]
    df = spark.createDataFrame(rows, "part string, uid long, v double")
    got = ordered_running_total(df, ["part"], "v", ["uid"], "v", n_buckets=5)
    w = Window.partitionBy("part").orderBy(F.col("v").desc(), F.col("uid"))
    ref = (df.withColumn("run", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("rk", F.rank().over(Window.partitionBy("part").orderBy(F.col("v").desc()))))
    ref = ref.withColumn("peak", F.max("run").over(Window.partitionBy("part")))
    a = {r["uid"]: (r["_running"], r["_rank"], r["_peak"]) for r in got.collect()}
    b = {r["uid"]: (r["run"], r["rk"], r["peak"]) for r in ref.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k])


def test_heavy_ties_and_nulls_equal_plain_windows(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(1500):
        if i % 3 == 0:
            v = 7.0  # a third of all rows share one value
        elif i % 17 == 0:
            v = None
        else:
            v = float(rnd.randint(-20, 60))
        rows.append(("p" if i % 5 else "q", i * 13 % 1501, v))
    df = spark.createDataFrame(rows, "part string, uid long, v double")
    got = ordered_running_total(df, ["part"], "v", ["uid"], None, n_buckets=8)
    w = Window.partitionBy("part").orderBy(F.col("v").desc_nulls_last(), F.col("uid"))
    ref = (df.withColumn("run", F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("rk", F.rank().over(Window.partitionBy("part").orderBy(F.col("v").desc_nulls_last()))))
    a = {(r["part"], r["uid"]): (r["_running"], r["_rank"]) for r in got.collect()}
    b = {(r["part"], r["uid"]): (r["run"], r["rk"]) for r in ref.collect()}
    assert a == b


def test_approximate_core_flags_differ_only_near_threshold(spark):
    rnd = random.Random(3)
    rows = [("G" if i % 3 else "1285", i, float(rnd.randint(-50, 500))) for i in range(2000)]
    lines = spark.createDataFrame(rows, "cover_id string, user_id long, net double")
    exact = {(r["cover_id"], r["user_id"]): (r["cum_share"], r["core"]) for r in ha.core_customers(lines).collect()}
    approx = {(r["cover_id"], r["user_id"]): r["core"] for r in ha.approx_core_customers(lines, n_buckets=16).collect()}
    assert approx.keys() == exact.keys()
    for k, flag in approx.items():
        share, core = exact[k]
        assert flag == core or abs(share - 0.8) <= 0.01


def test_worked_example_halo(spark):
    aff = spark.createDataFrame([("c", 1, 10, 30.0, 50.0, 100.0), ("c", 1, 11, 20.0, 50.0, 100.0)],
                                "cid3 string, user_id long, sku_id long, x double, category_net double, cover_net double")
    seg = spark.createDataFrame([("c", 1, "focus")], "cid3 string, user_id long, segment string")
    loss = spark.createDataFrame([("c", 10, 0.25), ("c", 11, 0.04)], "cid3 string, sku_id long, loss_prob double")
    losses = ha.expected_loss(aff, seg, loss)
    got = {r["sku_id"]: (r["d"], r["f"], r["m"], r["expected_loss"]) for r in losses.collect()}
    assert got[10] == pytest.approx((7.5, 21.375, 0.166, 14.932329), abs=1e-6)
    assert got[11] == pytest.approx((0.8, 2.3872, 0.166, 1.667671), abs=1e-6)
    sales = spark.createDataFrame(
        [("c", 10, 30.0, 50.0, 20.0, 100.0), ("c", 11, 20.0, 10.0, None, None)],
        "cid3 string, sku_id long, focus_sales double, primary_sales double, other_sales double, total_sales double")
    h = {r["sku_id"]: (r["alpha"], r["halo_factor"]) for r in ha.halo_factor(losses, sales).collect()}
    assert h[10] == pytest.approx((1.990977, 1.297293), abs=1e-6)
    assert h[11] == pytest.approx((2.084588, 1.0), abs=1e-6)
    filled = {r["sku_id"]: r["halo_factor"] for r in ha.halo_factor(losses, sales, fill_segments=True).collect()}
    assert filled[11] == pytest.approx(1.723059, abs=1e-6)


def test_loss_probability_fallback_is_sales_weighted(spark):
    sw = spark.createDataFrame([("c", 1, 1, 0.5), ("c", 2, 2, 0.1), ("c", 1, 2, 0.5)],
                               "cid3 string, src_item_id long, dst_item_id long, switching_prob double")
    sales = spark.createDataFrame([("c", 1, 30.0), ("c", 2, 10.0), ("c", 3, 5.0)],
                                  "cid3 string, sku_id long, total_sales double")
    got = {r["sku_id"]: r["loss_prob"] for r in ha.loss_probability(sw, sales).collect()}
    assert got[1] == pytest.approx(0.25) and got[2] == pytest.approx(0.01)
    assert got[3] == pytest.approx((0.25 * 30 + 0.01 * 10) / 40)


def test_halo_is_at_least_one_on_test_tables(spark, data_root):
    from shelfwise.plans import jobs
    out = jobs.combined_halo(spark, f"{data_root}/sf0.001")
    assert out.filter("loyal_halo < 1").count() == 0


def test_components_of_the_current_snapshot_are_attached(spark, data_root):
    from shelfwise.plans import jobs
    names = ["old_user_halo_outside", "old_user_new_halo_within", "new_user_halo_outside", "new_user_halo_within"]
    root = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{root}/halo_components.parquet").filter("dt = DATE'2026-06-30'").collect()
    current = {r["sku_id"]: [r[n] or 0.0 for n in names] for r in rows}
    got = {r["sku_id"]: [r[n] for n in names] for r in jobs.combined_halo(spark, root).collect()}
    assert got == {sku: current.get(sku, [0.0] * 4) for sku in got}
    assert any(any(v) for v in got.values())
