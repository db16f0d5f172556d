"""Structured Streaming jobs that keep two aggregates current.

Both jobs read files arriving in a folder (or a single file) as a stream,
keep their progress in a checkpoint in the shared checkpoint folder, and
write each micro-batch's output into a folder named after the batch id.
A replayed batch after a restart rewrites exactly its own folder, so no
row is lost or counted twice; the current result is read from those
folders.

* Daily SKU sales: windowed per-day aggregates with a 7-day watermark,
  emitted in update mode; the newest emitted row of each key is its
  current value.  State older than the watermark is dropped, so state
  stays bounded however long the stream runs.
* Co-view pair counts: each micro-batch stores its views per visit and SKU.
  The days it touched are then paired anew from all stored visits and
  replace their earlier pairs, so a view counts however late it arrives
  and no state is kept between batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import VIEW_SOURCES, money_sum
from shelfwise.operators.catalogue import filter_channel
from shelfwise.operators.views import VISIT_KEY, pair_counts
from shelfwise.sources.partitions import publish_partitions
from shelfwise.sources.storage import materialize


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a folder of arriving files, or over one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    # A file stream needs a folder as its base; a one-character glob names
    # the single file while the parent folder serves as the base.
    return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")


def _batch_folder_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def _read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or no rows before anything was stored."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    return _read_published(spark, out_dir, T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))


# ------------------------------------------------------------ daily sales

DAILY_SALES_SCHEMA = T.StructType([
    T.StructField("sku_id", T.LongType()), T.StructField("order_day", T.DateType()),
    T.StructField("lines", T.LongType()), T.StructField("units", T.DoubleType()),
    T.StructField("gross", T.DoubleType()), T.StructField("net", T.DoubleType())])


def daily_sales_stream(lines: DataFrame, late_days: int = 7) -> DataFrame:
    """Per-SKU daily sales of a stream of order lines, accepting lines up to ``late_days`` late."""
    v = lines.filter((F.col("valid") == F.lit(True)) & F.col("order_ts").isNotNull())
    # Day windows start at midnight UTC, so the session's wall-clock time is
    # written as if it were UTC: windows are then the session's calendar days.
    v = v.withColumn("_event", F.from_utc_timestamp(F.col("order_ts").cast("timestamp"), F.current_timezone()))
    agg = (v.withWatermark("_event", f"{late_days} days")
           .groupBy(F.window("_event", "1 day"), "sku_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"),
                money_sum("gross").alias("gross"), money_sum("net").alias("net")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("window.start") / 86400).cast("int"))
    return agg.select("sku_id", day.alias("order_day"),
                      "lines", "units", "gross", "net")


def run_daily_sku_sales(spark: SparkSession, source: str, schema: T.StructType, out_dir: str,
                        checkpoint_dir: str, late_days: int = 7,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has arrived (then stop) and return the current daily sales."""
    stream = daily_sales_stream(read_stream(spark, source, schema, max_files_per_trigger), late_days)
    q = (stream.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint_dir)
         .foreachBatch(_batch_folder_writer(out_dir))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current_daily_sales(spark, out_dir)


def _newest_compaction(spark: SparkSession, compact_dir: str | None):
    """Rows and covered batch id of the newest compaction snapshot, or ``(None, -1)``."""
    if not compact_dir:
        return None, -1
    full = T.StructType(DAILY_SALES_SCHEMA.fields + [T.StructField("through", T.LongType())])
    try:
        snaps = spark.read.schema(full).parquet(compact_dir)
        through = snaps.agg(F.max("through")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None, -1
        raise
    if through is None:
        return None, -1
    rows = snaps.filter(F.col("through") == through).drop("through").withColumn("batch_id", F.lit(through))
    return rows, through


def current_daily_sales(spark: SparkSession, out_dir: str, compact_dir: str | None = None) -> DataFrame:
    """The newest emitted row of each ``(sku_id, order_day)``.

    With ``compact_dir``, the newest compaction snapshot stands in for all
    batches it covers, so only later batch folders are read.
    """
    b = _read_batches(spark, out_dir, DAILY_SALES_SCHEMA)
    snap, through = _newest_compaction(spark, compact_dir)
    if snap is not None:
        b = snap.unionByName(b.filter(F.col("batch_id") > through))
    cols = ["lines", "units", "gross", "net"]
    latest = b.groupBy("sku_id", "order_day").agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return latest.select("sku_id", "order_day", *[F.col(f"r.{c}").alias(c) for c in cols])


def compact_daily_sales(spark: SparkSession, out_dir: str, compact_dir: str) -> int | None:
    """Store the current daily sales as a new snapshot covering every batch so far.

    The snapshot goes to ``compact_dir/through=<last batch id>``; nothing
    is deleted, and a snapshot that already exists is left as it is.
    Returns the covered batch id (None when no batch exists yet).
    """
    last = _read_batches(spark, out_dir, DAILY_SALES_SCHEMA).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    _, through = _newest_compaction(spark, compact_dir)
    if through >= last:
        return through
    current = current_daily_sales(spark, out_dir, compact_dir)
    current.write.mode("errorifexists").parquet(f"{compact_dir}/through={last}")
    return last


# ------------------------------------------------------------ view pairs

VISIT_SCHEMA = T.StructType([
    T.StructField("cid3", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("sku_id", T.LongType()), T.StructField("views", T.LongType()),
    T.StructField("view_day", T.DateType())])

PAIR_SCHEMA = T.StructType([
    T.StructField("cid3", T.StringType()), T.StructField("src_sku_id", T.LongType()),
    T.StructField("dst_sku_id", T.LongType()), T.StructField("pair_count", T.LongType()),
    T.StructField("through", T.LongType()), T.StructField("view_day", T.DateType())])


def _visit_batch_writer(skus: DataFrame, end, sources: tuple[str, ...], visits_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        v = batch.filter(F.col("session_id").isNotNull() & F.col("user_id").isNotNull() & F.col("cid3").isNotNull()
                         & F.col("view_ts").isNotNull() & F.col("source").isin(*sources))
        v = filter_channel(v.withColumn("view_day", F.to_date("view_ts")), skus, end)
        counts = v.groupBy(*VISIT_KEY, "sku_id").agg(F.count(F.lit(1)).alias("views"))
        publish_partitions(counts, f"{visits_dir}/batch_id={batch_id}", ["view_day"])
    return write


def pair_changed_days(spark: SparkSession, visits_dir: str, pairs_dir: str) -> None:
    """Pair the visits of every day that got views since it was last paired.

    Each day's pairs carry the last batch they include (``through``), so a
    run that stopped halfway is simply repeated for the days it left out.
    """
    visits = _read_batches(spark, visits_dir, VISIT_SCHEMA)
    paired = _read_published(spark, pairs_dir, PAIR_SCHEMA).groupBy("view_day").agg(F.max("through").alias("_done"))
    changed = visits.groupBy("view_day").agg(F.max("batch_id").alias("through")).join(paired, "view_day", "left")
    # One row per calendar day: small enough to broadcast, which prunes the other days' files.
    changed = materialize(changed.filter(F.col("through") > F.coalesce("_done", F.lit(-1))).select("view_day", "through"))
    days = F.broadcast(changed)
    counts = (visits.join(days.select("view_day"), "view_day", "left_semi")
              .groupBy(*VISIT_KEY, "sku_id").agg(F.sum("views").alias("views")))
    pairs = pair_counts(counts, VISIT_KEY, "sku_id", group=["cid3", "view_day"]).join(days, "view_day")
    publish_partitions(pairs.select("cid3", F.col("src").alias("src_sku_id"), F.col("dst").alias("dst_sku_id"),
                                    "pair_count", "through", "view_day"), pairs_dir, ["view_day"])


def run_view_pair_counts(spark: SparkSession, source: str, schema: T.StructType, skus: DataFrame, end,
                         out_dir: str, checkpoint_dir: str, sources: tuple[str, ...] = VIEW_SOURCES,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has arrived (then stop) and return the current pair counts."""
    visits_dir, pairs_dir = f"{out_dir}/visits", f"{out_dir}/pairs"
    q = (read_stream(spark, source, schema, max_files_per_trigger).writeStream
         .option("checkpointLocation", checkpoint_dir)
         .foreachBatch(_visit_batch_writer(skus, end, sources, visits_dir))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    pair_changed_days(spark, visits_dir, pairs_dir)
    return (_read_published(spark, pairs_dir, PAIR_SCHEMA).groupBy("cid3", "src_sku_id", "dst_sku_id")
            .agg(F.sum("pair_count").cast("long").alias("pair_count")))
