import datetime as dt
import tempfile

from pyspark.sql import types as T

from shelfwise.sources.delimited import parse_dirty_lines, read_delimited, write_delimited
from shelfwise.sources.partitions import publish_partitions, read_published
from shelfwise.sources.storage import materialize

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType()),
                       T.StructField("x", T.DoubleType())])


def test_parse_dirty_lines(spark):
    # Made-up export lines: a NUL byte, a warning line, short and long rows and a bad number.
    raw = spark.createDataFrame([("k\u00001\t2\t3.5",), ("WARN: skipped",), ("a\t1",), ("a\t1\t2\t3",), ("b\tx\t1",)],
                                "value string")
    got = parse_dirty_lines(raw, SCHEMA).collect()
    assert [tuple(r) for r in got] == [("ks1", 2, 3.5), ("b", None, 1.0)]


def test_delimited_round_trip(spark):
    df = spark.createDataFrame([("x y", 1, 2.5), ("中文", 2, None)], SCHEMA)
    path = tempfile.mkdtemp(prefix="shelfwise-tsv-") + "/out"
    write_delimited(df, path)
    back = read_delimited(spark, path, SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_publish_replaces_only_written_partitions(spark):
    schema = "k string, v long, dt date"
    path = tempfile.mkdtemp(prefix="shelfwise-pub-") + "/t"
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    first = spark.createDataFrame([("a", 1, d1), ("b", 2, d2)], schema)
    publish_partitions(first, path, ["dt"])
    publish_partitions(spark.createDataFrame([("c", 3, d2)], schema), path, ["dt"])
    rows = sorted(tuple(r) for r in read_published(spark, path, first.schema).collect())
    assert rows == [("a", 1, d1), ("c", 3, d2)]


def test_large_partitions_are_written_by_several_tasks(spark, tmp_path):
    big, small = dt.date(2026, 1, 1), "date_add(DATE'2026-01-02', CAST(id / 100 % 40 AS INT))"
    rows = spark.range(0, 400_000, 1, 8).selectExpr("xxhash64(id) AS v", f"IF(id % 100 > 0, DATE'{big}', {small}) AS dt")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "512k")
    try:
        publish_partitions(rows, str(tmp_path / "t"), ["dt"])
    finally:
        spark.conf.unset(size)
    files = {d.name: len(list(d.glob("*.parquet"))) for d in (tmp_path / "t").glob("dt=*")}
    assert files.pop(f"dt={big}") > 3
    # Small days that hash to the same shuffle partition as the large one are split with it.
    assert len(files) == 40 and sorted(files.values())[20] == 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 400_000


def test_incremental_load_is_idempotent_across_reruns_and_restarts(spark, data_root):
    from pyspark.sql import functions as F

    from shelfwise.operators.orders import ORDER_LINE_COLUMNS, load_order_lines
    from shelfwise.sources.tables import read_table

    lines = read_table(spark, f"{data_root}/sf0.001", "order_lines")
    days = sorted(r[0] for r in lines.select("dt").distinct().collect())
    first = lines.filter(F.col("dt") <= F.lit(days[len(days) // 2]))
    path = tempfile.mkdtemp(prefix="shelfwise-load-") + "/t"
    load_order_lines(first, path)            # a run stopped after the first half
    load_order_lines(lines, path)            # the restart loads everything
    out = load_order_lines(first, path)      # an earlier batch run again
    want = sorted(map(tuple, lines.select(*ORDER_LINE_COLUMNS).distinct().collect()), key=str)
    assert sorted(map(tuple, out.collect()), key=str) == want


def test_corrected_order_lines_leave_the_quarantine(spark, tmp_path):
    from shelfwise.operators.orders import quarantined, write_quarantine
    from shelfwise.sources.tables import SCHEMAS

    # Order lines made up for this test: the second one's net is above its gross until it is sent again.
    def batch(net):
        rows = [{"user_id": i, "parent_order_id": i, "order_id": i, "sku_id": 5, "order_ts": dt.datetime(2026, 1, 2), "qty": 1.0,
                 "gross": 2.0, "net": n, "valid": True, "cid1": "1", "cid3": "3", "dt": dt.date(2026, 1, 2)} for i, n in ((1, 1.0), (2, net))]
        return spark.createDataFrame(rows, SCHEMAS["order_lines"])

    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    assert write_quarantine(batch(5.0), clean, bad).count() == 1
    assert (spark.read.parquet(clean).count(), quarantined(spark, bad).count()) == (1, 1)
    assert write_quarantine(batch(1.5), clean, bad).count() == 0
    assert (spark.read.parquet(clean).count(), quarantined(spark, bad).count()) == (2, 0)


def test_partitions_of_earlier_runs_do_not_come_back(spark):
    from shelfwise.plans.jobs import publish

    first = spark.createDataFrame([("a", 1), ("b", 2)], "cid3 string, sku_id int")
    assert publish(first, spark, "stale", "x", ["cid3"], ["cid3", "sku_id"]).count() == 2
    moved = spark.createDataFrame([("a", 2)], "cid3 string, sku_id int")
    assert publish(moved, spark, "stale", "x", ["cid3"], ["cid3", "sku_id"]).collect() == [("a", 2)]


def test_steps_read_only_their_columns_of_stored_rows(spark):
    stored = materialize(spark.range(10).selectExpr("id", "id * 2 AS twice"))
    twice = stored.select("twice")
    assert "ReadSchema: struct<twice:bigint>" in twice._jdf.queryExecution().toString()
    assert sorted(r[0] for r in twice.collect()) == list(range(0, 20, 2))
