import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import frame
from shelfwise.functions.columns import normalise_value
from shelfwise.operators import catalogue as cat
from shelfwise.operators import profit as pm


def test_normalise_value(spark):
    df = spark.createDataFrame([("a#$b#$c/d",), ("其他",), ("x/y/z",), ("plain",), ("#$",)], "v string")
    got = [r[0] for r in df.select(normalise_value(F.col("v"))).collect()]
    assert got == ["c", "其它", "x", "plain", ""]


def test_observed_profit_rate_is_mean_of_ratios(spark):
    day = dt.date(2026, 1, 1)
    rows = [dict(sku_id=1, cid3="c", cid3_name="n", dt=day, gmv=g, net_profit=p, purchase_cost=0.0,
                 delivery_cost=0.0, promo_cost=0.0, platform_income=0.0) for p, g in [(1.0, 10.0), (30.0, 100.0), (5.0, 0.0)]]
    out = pm.observed_profit_rate(frame(spark, "profit_ledger", rows), dt.date(2025, 7, 1), dt.date(2026, 6, 30)).first()
    assert out["profit_rate"] == pytest.approx(20.0) and out["n_rows"] == 2


def test_trimmed_means(spark):
    rows = [(sku, "c", float(v)) for sku, n in [(1, 4), (2, 5), (3, 13)] for v in range(1, n + 1)]
    rates = spark.createDataFrame(rows, "sku_id long, cid3 string, rate double")
    got = {r["sku_id"]: r["label"] for r in pm.trimmed_profit_rate(rates, trim_above=5).collect()}
    assert got == {1: pytest.approx(2.5), 2: pytest.approx(3.0), 3: pytest.approx(7.5)}
    untrimmed = {r["sku_id"]: r["label"] for r in pm.trimmed_profit_rate(rates, trim_above=5000).collect()}
    assert untrimmed[3] == pytest.approx(7.0)


def test_trimming_with_tied_rates_drops_exactly_two(spark):
    rates = spark.createDataFrame([(1, "c", 5.0)] * 6, "sku_id long, cid3 string, rate double")
    assert pm.trimmed_profit_rate(rates, trim_above=1).first()["n_used"] == 4


def test_analysis_window():
    assert cat.analysis_window(end="2017-06-30")[0] == dt.date(2016, 7, 1)
    assert cat.analysis_window(end="2016-12-31")[0] == dt.date(2016, 1, 1)
    assert cat.analysis_window(as_of="2017-07-15") == (dt.date(2016, 7, 1), dt.date(2017, 6, 30))


def test_training_split_ignores_partitioning(spark):
    products = spark.createDataFrame([(i, 0) for i in range(3000)], "sku_id long, web_id int")
    labelled = spark.createDataFrame([(i,) for i in range(0, 3000, 2)], "sku_id long")
    a = {r["sku_id"]: r["role"] for r in pm.training_split(products, labelled).collect()}
    b = {r["sku_id"]: r["role"] for r in pm.training_split(products.repartition(7), labelled.repartition(3)).collect()}
    assert a == b
    lab = [v for v in a.values() if v != "score"]
    assert 0.27 <= lab.count("holdout") / len(lab) <= 0.33


def test_forest_beats_mean_on_planted_signal(spark, monkeypatch):
    from pyspark.ml.linalg import Vectors
    import random
    rnd = random.Random(1)
    rows = []
    for i in range(600):
        x1, x2 = rnd.randint(0, 5), rnd.random()
        rows.append((i, Vectors.dense([float(x1), x2]), 10 + 8 * x1 + rnd.random()))
    df = spark.createDataFrame(rows, ["sku_id", "features", "label"])
    train, hold = df.filter("sku_id % 10 < 7"), df.filter("sku_id % 10 >= 7")
    monkeypatch.setattr(pm, "TREE_RANGE", (10, 20))
    res = pm.tune_forest(train, hold, n_trials=2)
    assert res.holdout_mape < res.baseline_mape


def test_sku_brand_map_lowest_exact_match(spark):
    attrs = frame(spark, "sku_attributes", [
        dict(sku_id=1, attr_name="品牌", attr_value="Acme", web_id=0, seq=1),
        dict(sku_id=1, attr_name="品牌", attr_value="ACME", web_id=1, seq=2),
        dict(sku_id=2, attr_name="品牌", attr_value="Acme ", web_id=0, seq=3),
        dict(sku_id=3, attr_name="品牌", attr_value="Acme", web_id=2, seq=4)])
    brands = frame(spark, "brands", [dict(brand_id=7, brand_name="Acme"), dict(brand_id=5, brand_name="ACME")])
    got = {r["sku_id"]: (r["brand_id"], r["n_brands"]) for r in cat.sku_brand_map(attrs, brands).collect()}
    assert got == {1: (5, 2)}
