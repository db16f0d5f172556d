import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

import compare
import rows
from shelfwise.sources.tables import SCHEMAS, read_table
from shelfwise.streaming import jobs as st


def _land(spark, df, folder, days):
    """Copy the rows of the given load days into the landing folder, one file per day."""
    for d in days:
        df.filter(F.col("dt") == F.lit(d)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/dt_file={d}")


def test_daily_sales_restart_and_late_rows_match_batch(spark, data_root):
    root = f"{data_root}/sf0.001"
    lines = read_table(spark, root, "order_lines")
    days = sorted(r[0] for r in lines.select("dt").distinct().collect())
    work = tempfile.mkdtemp(prefix="shelfwise-stream-")
    landing, out, ck = f"{work}/landing", f"{work}/out", f"{work}/ck"
    os.makedirs(landing)
    half = len(days) // 2
    _land(spark, lines, landing, days[:half])
    st.run_daily_sku_sales(spark, landing, SCHEMAS["order_lines"], out, ck, max_files_per_trigger=20)
    _land(spark, lines, landing, days[half:])
    got = st.run_daily_sku_sales(spark, landing, SCHEMAS["order_lines"], out, ck, max_files_per_trigger=20)
    again = st.run_daily_sku_sales(spark, landing, SCHEMAS["order_lines"], out, ck)
    want = compare.run_sql(root, "streaming_daily_sku_sales")
    assert not compare.diff(got.toPandas(), want)
    assert not compare.diff(again.toPandas(), want)


def test_view_pairs_stream_matches_batch(spark, data_root):
    root = f"{data_root}/sf0.001"
    views = read_table(spark, root, "page_views")
    days = sorted(r[0] for r in views.select("dt").distinct().collect())
    work = tempfile.mkdtemp(prefix="shelfwise-stream-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    _land(spark, views, landing, days)
    skus = read_table(spark, root, "skus")
    end = skus.agg(F.max("dt")).first()[0]
    got = st.run_view_pair_counts(spark, landing, SCHEMAS["page_views"], skus, end, f"{work}/out", f"{work}/ck",
                                  max_files_per_trigger=25)
    assert not compare.diff(got.toPandas(), compare.run_sql(root, "streaming_view_pair_counts"))


def test_views_that_arrive_months_late_still_count(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    views = read_table(spark, root, "page_views")
    skus = read_table(spark, root, "skus")
    end = skus.agg(F.max("dt")).first()[0]
    landing = str(tmp_path / "landing")
    for name, part in (("odd", F.month("dt") % 2 == 1), ("even", F.month("dt") % 2 == 0)):
        views.filter(part).coalesce(1).write.parquet(f"{landing}/load={name}")
        got = st.run_view_pair_counts(spark, landing, SCHEMAS["page_views"], skus, end, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert not compare.diff(got.toPandas(), compare.run_sql(root, "streaming_view_pair_counts"))


def test_order_days_are_those_of_the_session_zone(spark, tmp_path):
    day = dt.date(2026, 1, 5)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        lines = rows.frame(spark, "order_lines", [rows.line(1, 1, 7, day, 0.1, hour=3), rows.line(1, 2, 7, day, 0.2, hour=23)])
        lines.coalesce(1).write.parquet(str(tmp_path / "in"))
        got = st.run_daily_sku_sales(spark, str(tmp_path / "in"), SCHEMAS["order_lines"], str(tmp_path / "out"), str(tmp_path / "ck"))
        assert [tuple(r) for r in got.collect()] == [(7, day, 2, 2.0, 0.3, 0.3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_compaction_keeps_the_current_result(spark, data_root):
    root = f"{data_root}/sf0.001"
    lines = read_table(spark, root, "order_lines")
    days = sorted(r[0] for r in lines.select("dt").distinct().collect())
    work = tempfile.mkdtemp(prefix="shelfwise-stream-")
    landing, out, ck, comp = f"{work}/landing", f"{work}/out", f"{work}/ck", f"{work}/compact"
    os.makedirs(landing)
    third = len(days) // 3
    _land(spark, lines, landing, days[:third])
    st.run_daily_sku_sales(spark, landing, SCHEMAS["order_lines"], out, ck, max_files_per_trigger=30)
    first = st.compact_daily_sales(spark, out, comp)
    assert st.compact_daily_sales(spark, out, comp) == first
    _land(spark, lines, landing, days[third:])
    st.run_daily_sku_sales(spark, landing, SCHEMAS["order_lines"], out, ck, max_files_per_trigger=30)
    got = st.current_daily_sales(spark, out, comp)
    assert not compare.diff(got.toPandas(), compare.run_sql(root, "streaming_daily_sku_sales"))
