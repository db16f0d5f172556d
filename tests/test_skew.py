import pytest
from pyspark.sql import functions as F

from shelfwise.operators.skew import join_spread


@pytest.fixture
def no_broadcast(spark):
    """Neither the catalogue is broadcast nor are shuffled partitions merged or split at run time."""
    held = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in held}
    for k, v in held.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _tables(spark):
    """A third of all facts belong to SKU 0; some have no SKU or one that isn't listed."""
    sku = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 1000 == 1, None).otherwise(F.col("id") % 2500)
    facts = spark.range(0, 60_000, 1, 4).select(sku.alias("sku_id"), F.col("id").alias("user_id"))
    return facts, spark.range(2000).select(F.col("id").alias("sku_id"), (F.col("id") % 7).alias("cid3"))


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_best_seller_is_spread_and_no_fact_is_lost(spark, no_broadcast, how):
    facts, rows = _tables(spark)
    got = join_spread(facts, rows, "sku_id", how, ["user_id"], rows_per_task=500)
    plain = facts.join(rows, "sku_id", how)
    assert got.columns == plain.columns
    assert got.exceptAll(plain).count() == plain.exceptAll(got).count() == 0
    sizes = sorted(r[1] for r in got.groupBy(F.spark_partition_id()).count().collect())
    assert sizes[-1] <= 2 * sizes[len(sizes) // 2]
    assert sorted(r[1] for r in plain.groupBy(F.spark_partition_id()).count().collect())[-1] > 20_000


def test_small_catalogue_is_joined_without_counting(spark):
    facts, rows = _tables(spark)
    got = join_spread(facts, rows, "sku_id", "inner", ["user_id"], rows_per_task=500)
    assert "_part" not in got._jdf.queryExecution().toString()


def test_other_joins_are_refused(spark):
    facts, rows = _tables(spark)
    with pytest.raises(ValueError):
        join_spread(facts, rows, "sku_id", "left", ["user_id"])
