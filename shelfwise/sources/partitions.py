"""Snapshot selection and partition-replacing writes.

Dimension tables arrive as full dated snapshots and facts as dated
partitions.  Filters on ``dt`` are written as plain predicates so Spark
prunes partitions (or, for the latest-snapshot semi join, prunes them at
run time); nothing here collects fact rows to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALLEST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def snapshot(df: DataFrame, end, mode: str = "at", start=None, column: str = "dt") -> DataFrame:
    """Rows of a dated table as seen at ``end``.

    ``at``: the snapshot dated ``end``; ``upto``: every row dated on or
    before ``end``; ``between``: rows dated ``start`` to ``end`` inclusive.
    """
    c = F.col(column)
    if mode == "at":
        return df.filter(c == F.lit(end))
    if mode == "upto":
        return df.filter(c <= F.lit(end))
    if mode == "between":
        if start is None:
            raise ValueError("mode 'between' needs a start date")
        return df.filter(c.between(F.lit(start), F.lit(end)))
    raise ValueError(f"unknown snapshot mode {mode!r}")


def latest_partition(df: DataFrame, pinned: Iterable = (), column: str = "dt") -> DataFrame:
    """Rows of the greatest ``column`` value plus any pinned values, unchanged.

    Written as a semi join against a one-row aggregate so the newest date
    never travels through the driver; repeated rows stay repeated.
    """
    newest = df.agg(F.max(column).alias(column))
    pinned = [p for p in pinned]
    if pinned:
        spark = df.sparkSession
        typ = df.schema[column].dataType
        pins = spark.createDataFrame([(p,) for p in pinned], f"{column} {typ.simpleString()}")
        newest = newest.unionByName(pins)
    return df.join(F.broadcast(newest.distinct()), column, "left_semi")


def publish_partitions(df: DataFrame, path: str, keys: list[str] | tuple[str, ...],
                       fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions it holds.

    Dynamic partition overwrite is set on the write itself, so a session
    left at the static default cannot erase other partitions.  Rows are
    clustered by the partition keys and adaptive execution sizes the write
    tasks by what was shuffled: a partition larger than
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` is split over
    several tasks and files, small ones share a task.
    """
    spark = df.sparkSession
    before = spark.conf.get(SMALLEST_TASK, None)
    # By default tasks under 1 MB are merged, which would leave hundreds of
    # tiny partitions to a single task.
    spark.conf.set(SMALLEST_TASK, "16k")
    try:
        (df.hint("rebalance", *keys).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*keys)
           .format(fmt)
           .save(path))
    finally:
        if before is None:
            spark.conf.unset(SMALLEST_TASK)
        else:
            spark.conf.set(SMALLEST_TASK, before)


def as_date(value) -> _dt.date:
    """Accept a date, a datetime or ISO text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def read_published(spark, path: str, schema) -> "DataFrame":
    """Read a table written by :func:`publish_partitions` with the schema it was written with.

    Passing the schema keeps partition columns at their written type
    (category codes stay text instead of being inferred as numbers).
    """
    return spark.read.schema(schema).parquet(path)
