"""Jobs over other scopes than single categories: joint categories and windows of their own dates.

A scope is one more grouping key of the same plan, so any number of them
run together, and each gives what it would give alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import GROUP_COVER_CID1, GROUP_COVER_ID, cover_of
from shelfwise.operators import catalogue as cat
from shelfwise.operators import halo as ha
from shelfwise.operators import orders as od
from shelfwise.operators import switching as sw
from shelfwise.operators.switching_periods import order_switching_by_period
from shelfwise.plans.jobs import halo_lines, halo_parts, publish
from shelfwise.plans.run import Run

PAIR_COLUMNS = ["src_sku_id", "dst_sku_id", "flow", "cr", "ci", "final_flow", "switching_prob"]


def _pairs(matrix: DataFrame) -> DataFrame:
    """A switching detail table with the columns that published SKU matrices have."""
    return matrix.select("cid3", F.col("src_item_id").alias("src_sku_id"), F.col("dst_item_id").alias("dst_sku_id"),
                         F.col("raw_flow").alias("flow"), "cr", "ci", "final_flow", "switching_prob")


# --------------------------------------------------------- joint categories

def _joint(r: Run) -> DataFrame:
    return cat.joint_categories(cat.clean_category_tree(r.table("categories")))


def _joint_switching(r: Run, joint: DataFrame) -> DataFrame:
    """Switching from order to order within joint categories, keyed by their short code."""
    sold = sw.sold_lines(r.table("order_lines"), r.table("skus"), r.start, r.end)
    moved = cat.into_joint(sold.withColumn("cid2", F.lit(None).cast("string")), joint).filter(F.col("cid3").isNotNull())
    return sw.eligible_order_switching(moved, r.start, basket=sw.ORDER)


def merged_category_switching(spark, tables_dir) -> DataFrame:
    """SKU switching where all third-level categories of a second-level one count as one.

    Shoppers who move between near categories, say from one kind of kettle
    to another, then count as switching and not as lost.  Each order is a
    basket.  The matrix is published by run date and joint category, and
    next to it a table that describes the scopes.
    """
    r = Run(spark, tables_dir)
    joint = _joint(r)
    names = joint.select("cid1", "cid2", F.col("joint").alias("cid3"), "merged_cid3", "merged_name")
    out = _pairs(_joint_switching(r, joint)).join(names, "cid3").drop("cid3")
    scopes = cat.describe_scopes(joint.select(
        "cid1", "cid2", F.col("merged_cid3").alias("cid3"), F.lit("both").alias("channel"), F.lit("lvl3").alias("level"),
        F.col("merged_name").alias("description"), F.lit("sku").alias("grain"))).filter(F.col("grain") == "sku")
    publish(scopes.withColumnRenamed("grain", "item_type").withColumn("dt", F.lit(r.end)), spark, "merged_category_scopes", tables_dir, ["dt"], ["scope_id"])
    return publish(out.withColumn("dt", F.lit(r.end)), spark, "merged_category_switching", tables_dir, ["dt", "cid1", "cid2"],
                   ["cid1", "cid2", "merged_cid3", "merged_name", *PAIR_COLUMNS])


def merged_category_halo(spark, tables_dir) -> DataFrame:
    """Loyalty halo of each SKU within its joint category; published by run date and joint category.

    A customer's dependence and segment refer to the joint category.  Lines
    of categories outside the tree count towards what customers spend in
    the cover, but have no halo of their own.
    """
    r = Run(spark, tables_dir)
    joint = _joint(r)
    lines = cat.into_joint(halo_lines(r), joint)
    lines = lines.withColumn("cover_id", F.when(F.col("cid3").isNull(), F.col("cover_id")).otherwise(
        cover_of(F.col("cid1"), GROUP_COVER_CID1, GROUP_COVER_ID)))
    _, _, affinity, segments, sales = halo_parts(lines)
    loss = ha.loss_probability(_joint_switching(r, joint), sales)
    out = ha.halo_factor(ha.expected_loss(affinity, segments, loss), sales)
    names = joint.select("cid1", "cid2", F.col("joint").alias("cid3"), "merged_cid3", cover_of(F.col("cid1")).alias("cover_id"))
    out = out.join(names, "cid3")
    return publish(out.drop("cid3").withColumn("dt", F.lit(r.end)), spark, "merged_category_halo", tables_dir, ["dt", "cid1", "cid2"],
                   ["cid1", "cid2", "merged_cid3", "sku_id", "cover_id", "halo_factor", "alpha",
                    *[f"{s}_{c}" for s in ha.SEGMENTS for c in ("sales", "buyers", "avg")], "total_sales"])


# ------------------------------------------------------------ own dates

def switching_history(spark, tables_dir, months: int = 7) -> DataFrame:
    """SKU switching as it stood at the last ``months`` month ends, each over its own year of orders.

    All use the current catalogue, so changes come from orders alone.
    ``prob_change`` compares with the month end before, and is null where
    the pair had no switching then.  Published by month end and category.
    """
    r = Run(spark, tables_dir)
    periods = [cat.analysis_window(as_of=cat.months_after(r.end, m)) for m in range(2 - months, 2)]
    lines = od.lines_of_periods(r.table("order_lines"), periods)
    usable = sw.usable_lines(cat.filter_channel(lines.filter(F.col("order_ts").isNotNull()), r.table("skus"), r.end))
    out = order_switching_by_period(sw.with_item(usable), months).withColumnsRenamed(
        {"src_item_id": "src_sku_id", "dst_item_id": "dst_sku_id", "raw_flow": "flow"})
    start, end = (F.element_at(F.array(*[F.lit(p[k]) for p in periods]), F.col("period") + 1) for k in (0, 1))
    out = out.withColumn("start_date", start).withColumn("end_date", end).drop("period")
    return publish(out, spark, "switching_history", tables_dir, ["end_date", "cid3"], ["end_date", "start_date", "cid3", *PAIR_COLUMNS, "prob_change"])
