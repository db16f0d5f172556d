"""Ranks and running sums over very large groups without a one-task window.

A window ordered over a whole group (all customers of a cover, all SKUs of
a category) runs in one task per group, and one group may hold a third of
all rows.  Instead, rows are bucketed by approximate quantiles of the sort
value (a monotone function of it, so the order between buckets is known),
each bucket is totalled, the small table of bucket totals is
prefix-summed, and an ordinary window then runs inside each bucket only.

A value shared by very many rows (say a third of all customers with the
same spend) shows up as a quantile bound.  Rows equal to a bound form
their own group of pure ties, whose order is decided by the tie-break
column alone, so that group is split again by quantiles of the tie-break.
The results are exact: quantiles only decide how the work is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.storage import materialize


def ordered_running_total(df: DataFrame, partition_cols: list[str], order_col: str,
                          tiebreak_cols: list[str], value_col: str | None = None,
                          n_buckets: int = 64, accuracy: int = 10_000,
                          materialize_input: bool = True) -> DataFrame:
    """Add exact order statistics for ``order_col`` descending within each partition.

    Adds ``_rank`` (rank with ties, 1 for the largest value), ``_running``
    (inclusive running sum of ``value_col`` in the order ``order_col``
    descending then ``tiebreak_cols`` ascending), ``_count`` (rows in the
    partition), ``_total`` (sum of ``value_col``) and ``_peak`` (greatest
    running sum).  Without ``value_col`` the running sum counts rows.
    Needs at least one partition column (add a constant column for one
    global order) and a numeric first tie-break column.  NULL sort values
    come last.  The input is read by four passes (bounds, tie bounds,
    group totals, windows), so by default it is materialized once in the
    shared checkpoint folder first.
    """
    parts = list(partition_cols)
    tb = tiebreak_cols[0]
    val = F.col(value_col) if value_col else F.lit(1).cast("long")
    d = df.withColumn("_v", val).withColumn("_o", F.col(order_col).cast("double"))
    if materialize_input:
        d = materialize(d)
    probs = [i / n_buckets for i in range(1, n_buckets)]

    # Bucket b holds values with exactly b bounds above them, so bucket 0
    # holds the largest values.  Within a bucket the bound value itself is
    # the smallest; its rows (_e = 1) are pure ties and come last.
    bounds = d.groupBy(*parts).agg(F.percentile_approx("_o", probs, accuracy).alias("_bounds"))
    d = d.join(bounds, parts, "inner")
    d = (d.withColumn("_b", F.when(F.col("_o").isNull(), F.lit(n_buckets))
                      .otherwise(F.size(F.filter("_bounds", lambda b: b > F.col("_o")))))
          .withColumn("_e", F.when(F.col("_o").isNull(), F.lit(1))
                      .otherwise(F.array_contains("_bounds", F.col("_o")).cast("int")))
          .drop("_bounds"))

    # Pure-tie groups are split by quantiles of the tie-break column.
    ties = (d.filter(F.col("_e") == 1).groupBy(*parts, "_b")
            .agg(F.percentile_approx(F.col(tb).cast("double"), probs, accuracy).alias("_tb_bounds")))
    d = d.join(ties, parts + ["_b"], "left")
    sub = F.size(F.filter("_tb_bounds", lambda x: x < F.col(tb).cast("double")))
    d = d.withColumn("_s", F.when(F.col("_e") == 1, sub).otherwise(F.lit(0))).drop("_tb_bounds")

    group = ["_b", "_e", "_s"]
    stats = d.groupBy(*parts, *group).agg(
        F.sum("_v").alias("_gsum"), F.count(F.lit(1)).alias("_gcnt"),
        F.sum(F.greatest(F.col("_v"), F.lit(0))).alias("_gpos"), F.max("_v").alias("_gmax"))
    before = Window.partitionBy(*parts).orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    before_in_tie = Window.partitionBy(*parts, "_b", "_e").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    stats = stats.select(
        *parts, *group,
        F.coalesce(F.sum("_gsum").over(before), F.lit(0)).alias("_off_sum"),
        # Rank counts only rows with a strictly greater value: earlier
        # sub-groups of the same tie group do not count.
        (F.coalesce(F.sum("_gcnt").over(before), F.lit(0))
         - F.coalesce(F.sum("_gcnt").over(before_in_tie), F.lit(0))).alias("_off_cnt"),
        F.sum("_gcnt").over(whole).alias("_count"),
        F.sum("_gsum").over(whole).alias("_total"),
        F.sum("_gpos").over(whole).alias("_pos"),
        F.max("_gmax").over(whole).alias("_maxv"))
    d = d.join(stats, parts + group, "inner")

    order = [F.col("_o").desc_nulls_last()] + [F.col(c).asc() for c in tiebreak_cols]
    wi = Window.partitionBy(*parts, *group).orderBy(*order)
    wr = Window.partitionBy(*parts, *group).orderBy(F.col("_o").desc_nulls_last())
    d = (d.withColumn("_running", F.col("_off_sum") + F.sum("_v").over(wi.rowsBetween(Window.unboundedPreceding, 0)))
          .withColumn("_rank", F.col("_off_cnt") + F.rank().over(wr)))
    # Sorted descending, the running sum peaks after the last positive
    # value; with no positive value it peaks at the first row, whose value
    # is the largest (the sort and value columns coincide where this is used).
    d = d.withColumn("_peak", F.when(F.col("_pos") > 0, F.col("_pos")).otherwise(F.col("_maxv")))
    return d.drop("_v", "_o", "_b", "_e", "_s", "_off_sum", "_off_cnt", "_pos", "_maxv")
