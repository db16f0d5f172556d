"""Which attributes shoppers hold on to when they switch, as one tree per category.

The trees of all categories grow together, one level at a time.  A level
looks at the switching flow inside each node and splits the node by the
attribute whose value switchers keep more often than chance would have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.storage import materialize

#: Gains up to this are rounding errors, and gains that close to each other are equal.
LEAST_GAIN = 1e-9


def attribute_gains(flows: DataFrame) -> DataFrame:
    """``node``, ``attr_name`` and ``gain`` for each attribute not yet used above a node.

    ``flows`` has ``node``, ``used`` (names), ``flow`` and the attributes of
    both ends (``src`` and ``dst``, maps).  The gain is the share of flow
    between equal values, less what it would be if the values at both ends
    were independent.  A missing value is a value of its own.
    """
    name = F.explode(F.array_except(F.array_union(F.map_keys("src"), F.map_keys("dst")), "used"))
    total = flows.groupBy("node").agg(F.sum("flow").alias("total"))
    by_name = flows.select("node", "flow", "src", "dst", name.alias("attr_name")).select(
        "node", "attr_name", "flow", F.col("src")[F.col("attr_name")].alias("a"), F.col("dst")[F.col("attr_name")].alias("b"))
    none, same = F.lit(0.0), F.when(F.col("a").eqNullSafe(F.col("b")), F.col("flow")).otherwise(0.0)
    ends = F.explode(F.array(F.struct(F.col("a").alias("value"), F.col("flow").alias("leaving"), none.alias("arriving"), same.alias("kept")),
                             F.struct(F.col("b").alias("value"), none.alias("leaving"), F.col("flow").alias("arriving"), none.alias("kept"))))
    values = by_name.select("node", "attr_name", ends.alias("e")).groupBy("node", "attr_name", "e.value").agg(
        *[F.sum(f"e.{c}").alias(c) for c in ("leaving", "arriving", "kept")])
    # Pairs without the name at either end switch between missing values.
    named = values.groupBy("node", "attr_name").agg(F.sum("leaving").alias("named"), F.sum("kept").alias("kept"),
                                                    F.sum(F.when(F.col("value").isNotNull(), F.col("leaving") * F.col("arriving")).otherwise(0.0)).alias("chance"),
                                                    *[F.sum(F.when(F.col("value").isNull(), F.col(c)).otherwise(0.0)).alias(f"missing_{c}") for c in ("leaving", "arriving")])
    unnamed = F.col("total") - F.col("named")
    chance = F.col("chance") + (F.col("missing_leaving") + unnamed) * (F.col("missing_arriving") + unnamed)
    return named.join(total, "node").select("node", "attr_name", ((F.col("kept") + unnamed) / F.col("total") - chance / F.col("total") ** 2).alias("gain"))


def best_splits(gains: DataFrame) -> DataFrame:
    """The attribute with the highest gain of each node, the smallest name among equals; nodes without any gain are absent."""
    listed = gains.groupBy("node").agg(F.max("gain").alias("best"), F.collect_list(F.struct("attr_name", "gain")).alias("all"))
    chosen = F.array_min(F.filter("all", lambda g: g["gain"] >= F.col("best") - LEAST_GAIN))
    return listed.filter(F.col("best") > LEAST_GAIN).select("node", chosen.alias("c")).select("node", "c.attr_name", "c.gain")


def decision_tree(matrix: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per category, SKU and level of its tree.

    ``matrix`` has ``cid3``, ``src_item_id``, ``dst_item_id`` and
    ``final_flow``, ``attributes`` one ``value`` for each ``sku_id`` and
    ``attr_name``.  ``node_skus`` counts the SKUs that share the node the
    level puts the SKU in.  There are at most as many levels as attribute
    names in a category.
    """
    values = attributes.groupBy("sku_id").agg(F.map_from_entries(F.collect_list(F.struct("attr_name", "value"))).alias("v"))
    skus = matrix.select("cid3", F.explode(F.array("src_item_id", "dst_item_id")).alias("sku_id")).distinct()
    none = F.create_map().cast("map<string,string>")
    used = F.array().cast("array<string>")
    members = materialize(skus.join(values, "sku_id", "left").select("cid3", "sku_id", F.coalesce("v", none).alias("v"), F.col("cid3").alias("node")))
    of = lambda end: members.select("cid3", F.col("sku_id").alias(f"{end}_item_id"), F.col("v").alias(end))
    flows = materialize(matrix.filter((F.col("src_item_id") != F.col("dst_item_id")) & (F.col("final_flow") > 0))
                        .join(of("src"), ["cid3", "src_item_id"]).join(of("dst"), ["cid3", "dst_item_id"])
                        .select(F.col("cid3").alias("node"), used.alias("used"), F.col("final_flow").alias("flow"), "src", "dst"))
    levels, depth = [], 0
    while True:
        splits = materialize(best_splits(attribute_gains(flows)))
        if splits.isEmpty():
            break
        depth += 1
        child = lambda value: F.md5(F.to_json(F.struct("node", value.alias("value"))).cast("binary"))
        own = F.col("v")[F.col("attr_name")]
        members = materialize(members.join(splits, "node").withColumn("attr_value", own).withColumn("node", child(own)))
        sizes = members.groupBy("node").agg(F.count(F.lit(1)).alias("node_skus"))
        levels.append(members.join(sizes, "node").select("cid3", "sku_id", F.lit(depth).alias("depth"), "attr_name", "attr_value", "gain", "node_skus"))
        members = members.select("cid3", "sku_id", "v", "node")
        a, b = (F.col(end)[F.col("attr_name")] for end in ("src", "dst"))
        flows = materialize(flows.join(splits, "node").filter(a.eqNullSafe(b)).select(
            child(a).alias("node"), F.array_append("used", F.col("attr_name")).alias("used"), "flow", "src", "dst"))
    if not levels:
        return members.select("cid3", "sku_id", F.lit(0).alias("depth"), *[F.lit(None).cast(t).alias(c) for c, t in (
            ("attr_name", "string"), ("attr_value", "string"), ("gain", "double"), ("node_skus", "bigint"))]).limit(0)
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out
