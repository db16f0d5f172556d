"""Order-line selection, validation and idempotent loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.partitions import publish_partitions, read_published

ORDER_LINE_COLUMNS = ["user_id", "parent_order_id", "order_id", "sku_id", "order_ts", "qty",
                      "gross", "net", "valid", "shop_id", "cid1", "cid3", "dt"]


def valid_order_lines(lines: DataFrame, start, end, categories: DataFrame | None = None) -> DataFrame:
    """Valid lines loaded from ``start`` to ``end`` inclusive (by ``dt``).

    ``categories`` (a ``cid3`` column) optionally restricts the categories;
    it is applied as a semi join so it never multiplies rows.  Rows are
    returned unchanged; repeats stay.
    """
    out = lines.filter((F.col("valid") == F.lit(True)) & F.col("dt").between(F.lit(start), F.lit(end)))
    if categories is not None:
        out = out.join(categories.select("cid3").distinct(), "cid3", "left_semi")
    return out


def lines_of_scopes(lines: DataFrame, scopes: DataFrame) -> DataFrame:
    """Valid lines of each scope's category, loaded within the scope's own inclusive dates, with its ``scope_id``.

    ``scopes`` has ``scope_id``, ``cid3``, ``start`` and ``end``.  A scope
    of several categories has a row for each; a line stands once for every
    scope it belongs to.
    """
    s = scopes.select("scope_id", F.col("cid3").alias("_cid3"), F.col("start").alias("_start"), F.col("end").alias("_end"))
    valid = lines.filter(F.col("valid") == F.lit(True))
    return valid.join(s, (valid["cid3"] == s["_cid3"]) & valid["dt"].between(s["_start"], s["_end"])).drop("_cid3", "_start", "_end")


def lines_of_periods(lines: DataFrame, periods: list[tuple]) -> DataFrame:
    """Valid lines loaded within any of the inclusive ``(start, end)`` dates.

    Each stands once; ``at`` has a flag for every period that tells whether
    the line belongs to it.
    """
    at = F.array(*[F.col("dt").between(F.lit(start), F.lit(end)) for start, end in periods])
    within = F.col("dt").between(F.lit(min(p[0] for p in periods)), F.lit(max(p[1] for p in periods)))
    return lines.filter((F.col("valid") == F.lit(True)) & within).withColumn("at", at).filter(F.array_contains("at", True))


def order_day(col: str = "order_ts"):
    """Calendar day of an order timestamp."""
    return F.to_date(F.col(col))


# Validation rules in the order they are checked; a row is set aside with
# the first rule it breaks.
QUARANTINE_RULES = ("no_timestamp", "no_net", "net_above_gross", "dt_before_order")


def quarantine_reason(df: DataFrame):
    """The first broken rule of a line, or NULL for a usable line."""
    return (F.when(F.col("order_ts").isNull(), F.lit("no_timestamp"))
            .when(F.col("net").isNull(), F.lit("no_net"))
            .when(F.col("net") > F.col("gross"), F.lit("net_above_gross"))
            .when(F.col("dt") < F.to_date("order_ts"), F.lit("dt_before_order")))


def split_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: clean rows unchanged, bad rows with their reason.

    Together they hold exactly the input rows; repeated inputs give
    repeated outputs.
    """
    tagged = lines.withColumn("_reason", quarantine_reason(lines))
    clean = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).select(
        "parent_order_id", "order_id", "sku_id", "user_id", "dt", F.col("_reason").alias("reason"))
    return clean, bad


def write_quarantine(lines: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean rows partitioned by ``dt`` and bad rows beside them; return counts per reason.

    Both tables are replaced for every date of the batch.  A date whose bad
    rows were all corrected gets one row without a reason, as a partition is
    only replaced where there is something to write; :func:`quarantined`
    leaves those rows out.
    """
    clean, bad = split_quarantine(lines)
    dates = lines.select("dt").distinct()
    cleared = dates.select(*[F.lit(None).cast(bad.schema[c].dataType).alias(c) if c != "dt" else F.col("dt") for c in bad.columns])
    publish_partitions(clean, clean_path, ["dt"])
    publish_partitions(bad.unionByName(cleared), quarantine_path, ["dt"])
    return quarantined(lines.sparkSession, quarantine_path).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantined(spark, quarantine_path: str) -> DataFrame:
    """Rows set aside by :func:`write_quarantine`."""
    return spark.read.parquet(quarantine_path).filter(F.col("reason").isNotNull())


def load_order_lines(batch: DataFrame, table_path: str) -> DataFrame:
    """Load a batch of order lines into a ``dt``-partitioned table without repeats.

    The batch is collapsed to distinct rows and replaces exactly the ``dt``
    partitions it contains (dynamic overwrite).  Running the same batch
    again, or again after a stop part-way through, produces the same
    table.  Returns the table's full content.
    """
    rows = batch.select(*ORDER_LINE_COLUMNS).distinct()
    publish_partitions(rows, table_path, ["dt"])
    return read_published(batch.sparkSession, table_path, rows.schema).select(*ORDER_LINE_COLUMNS)
