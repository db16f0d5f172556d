"""Joins of facts with the catalogue that no best-selling product can slow down.

A product may hold a large part of all order lines or page views.  Where
the catalogue is too large to broadcast, such a join is a shuffle by
product, and all lines of a best-seller would go to one task.  Here they
are dealt over several tasks, each with its own copy of the product's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Facts of one key that may share a task.
ROWS_PER_TASK = 1_000_000


def broadcastable(df: DataFrame) -> bool:
    """Whether Spark's own size estimate lets it broadcast ``df``."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= limit


def join_spread(facts: DataFrame, rows: DataFrame, key: str, how: str, spread_by: list[str],
                rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Inner or left semi join of ``facts`` with ``rows`` on ``key``, with frequent keys split.

    Keys with more than ``rows_per_task`` facts are counted first (one
    column is read for it) and split by a hash of ``spread_by``, which
    should tell a key's facts apart.  At most one key in ``rows_per_task``
    facts is frequent, so their list is small enough to broadcast.
    """
    if how not in ("inner", "left_semi"):
        raise ValueError(f"cannot split keys in a {how!r} join")
    if broadcastable(rows):
        return facts.join(rows, key, how)
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > rows_per_task)
    parts = F.broadcast(counts.select(key, F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_parts")))
    n_parts = F.coalesce("_parts", F.lit(1))
    dealt = facts.join(parts, key, "left").withColumn("_part", F.pmod(F.xxhash64(*spread_by), n_parts).cast("int")).drop("_parts")
    copies = rows.join(parts, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), n_parts - 1))).drop("_parts")
    return dealt.join(copies, [key, "_part"], how).drop("_part")
