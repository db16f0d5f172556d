"""Category tree, catalogue snapshot, channels, brands and sub-categories."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import BRAND_ATTR, SUBCATEGORY_ATTR, channel_of, trim_space
from shelfwise.operators.skew import join_spread
from shelfwise.sources.partitions import as_date


def months_after(first: _dt.date, months: int) -> _dt.date:
    """The first day of the month ``months`` after (or, if negative, before) that of ``first``."""
    years, month = divmod(first.month - 1 + months, 12)
    return _dt.date(first.year + years, month + 1, 1)


def analysis_window(end=None, as_of=None, start=None, years: int = 1) -> tuple[_dt.date, _dt.date]:
    """Inclusive ``(start, end)`` dates of an analysis.

    A missing ``end`` is the last day of the month before ``as_of``; a
    missing ``start`` is the first day of the month after ``end``,
    ``years`` earlier.
    """
    if end is None:
        if as_of is None:
            raise ValueError("give end or as_of")
        first = as_date(as_of).replace(day=1)
        end = first - _dt.timedelta(days=1)
    end = as_date(end)
    if start is None:
        nxt = (end.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)
        start = nxt.replace(year=nxt.year - years)
    return as_date(start), end


def analysis_window_columns(scopes: DataFrame, years: int = 1) -> DataFrame:
    """Fill missing ``start``/``end`` of a scopes table with the rule of :func:`analysis_window`.

    ``as_of`` is a column of ``scopes``; the rule runs as column
    expressions, so any number of scopes resolve in one pass.
    """
    end = F.coalesce(F.col("end"), F.date_sub(F.trunc("as_of", "month"), 1))
    start = F.coalesce(F.col("start"), F.add_months(F.date_add(end, 1), -12 * years))
    return scopes.withColumn("end", end).withColumn("start", start)


def clean_category_tree(categories: DataFrame) -> DataFrame:
    """One hierarchy row per third-level code.

    Placeholder rows (code text ``NULL``) are dropped; a code listed more
    than once takes the listing with the smallest ``cid2`` then ``cid1``,
    and ``n_listings`` says how often it was listed.  Names are stripped of
    surrounding white space only.
    """
    rows = categories.filter(F.col("cid3").isNotNull() & (F.col("cid3") != "NULL"))
    best = F.min(F.struct("cid2", "cid1", "cid2_name", "cid1_name", "cid3_name"))
    out = rows.groupBy("cid3").agg(best.alias("b"), F.count(F.lit(1)).alias("n_listings"))
    return out.select(
        "cid3",
        trim_space(F.col("b.cid3_name")).alias("cid3_name"),
        F.col("b.cid2").alias("cid2"),
        trim_space(F.col("b.cid2_name")).alias("cid2_name"),
        F.col("b.cid1").alias("cid1"),
        trim_space(F.col("b.cid1_name")).alias("cid1_name"),
        "n_listings",
    )


def resolve_categories(codes: DataFrame, tree: DataFrame, list_col: str = "cid3_list",
                       key_cols: tuple[str, ...] = ("scope_id",)) -> DataFrame:
    """Look up the parents and name of each code in a hyphen-joined list.

    Order and repeats of the list are kept; an unknown code gives ``0``,
    ``0`` and an empty name.  Returns the key columns plus hyphen-joined
    ``cid1s``, ``cid2s`` and ``names``.  The tree is a small fixed table and
    is broadcast.
    """
    exploded = codes.select(*key_cols, F.posexplode(F.split(list_col, "-")).alias("pos", "cid3"))
    looked = exploded.join(F.broadcast(tree.select("cid3", "cid1", "cid2", "cid3_name")), "cid3", "left")
    agg = looked.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(F.struct("pos", F.coalesce("cid1", F.lit("0")).alias("c1"),
                                             F.coalesce("cid2", F.lit("0")).alias("c2"),
                                             F.col("cid3_name").alias("nm")))).alias("items"))
    return agg.select(
        *key_cols,
        F.array_join(F.col("items.c1"), "-").alias("cid1s"),
        F.array_join(F.col("items.c2"), "-").alias("cid2s"),
        F.array_join(F.col("items.nm"), "-", "").alias("names"),
    )


def describe_scopes(scopes: DataFrame) -> DataFrame:
    """Scope table with ids; every SKU-grain scope also gets a brand twin.

    ``scope_id`` is ``cid1_cid2_cid3_channel_level_description_grain``.
    """
    grains = F.when(F.col("grain") == "sku", F.array(F.lit("sku"), F.lit("brand"))).otherwise(F.array("grain"))
    out = scopes.withColumn("grain", F.explode(grains))
    sid = F.concat_ws("_", "cid1", "cid2", "cid3", "channel", "level",
                      F.coalesce("description", F.lit("")), "grain")
    return out.withColumn("scope_id", sid).select(
        "scope_id", "cid1", "cid2", "cid3", "channel", "level", "description", "grain",
        *[c for c in ("start", "end", "parent_scope_id") if c in scopes.columns])


def joint_categories(tree: DataFrame) -> DataFrame:
    """One row per second-level category that joins all its third-level ones.

    ``joint`` is the smallest member code, a short key for grouping facts;
    ``merged_cid3`` and ``merged_name`` join the members' codes and names
    with hyphens in order of the codes, and ``members`` lists the codes.
    """
    listed = tree.groupBy("cid1", "cid2").agg(F.sort_array(F.collect_list(F.struct("cid3", "cid3_name"))).alias("m"))
    return listed.select("cid1", "cid2", F.col("m")[0]["cid3"].alias("joint"), F.array_join("m.cid3", "-").alias("merged_cid3"),
                         F.array_join("m.cid3_name", "-").alias("merged_name"), F.col("m.cid3").alias("members"))


def into_joint(facts: DataFrame, joint: DataFrame) -> DataFrame:
    """``facts`` moved to the joint categories of :func:`joint_categories`, with ``joint`` as their ``cid3``.

    Facts whose category is in none have no ``cid3`` afterwards.
    """
    codes = joint.select(F.explode("members").alias("member_cid3"), "cid1", "cid2", F.col("joint").alias("cid3"))
    return merge_categories(facts, codes, keep_unlisted=False)


def merge_categories(facts: DataFrame, merge_map: DataFrame, keep_unlisted: bool = True) -> DataFrame:
    """Rewrite member category codes to a merged scope's joined code.

    ``merge_map`` has ``member_cid3`` and the joined ``cid1``, ``cid2``,
    ``cid3`` codes; facts of unlisted categories keep their codes, or lose
    their ``cid3`` without ``keep_unlisted``.  The map is one row per member
    category, so it is broadcast.
    """
    m = merge_map.select(F.col("member_cid3").alias("cid3"), F.col("cid1").alias("_m1"),
                         F.col("cid2").alias("_m2"), F.col("cid3").alias("_m3"))
    j = facts.join(F.broadcast(m), "cid3", "left")
    return (j.withColumn("cid1", F.coalesce("_m1", "cid1"))
             .withColumn("cid2", F.coalesce("_m2", "cid2"))
             .withColumn("cid3", F.coalesce("_m3", "cid3") if keep_unlisted else F.col("_m3"))
             .drop("_m1", "_m2", "_m3"))


def current_skus(skus: DataFrame, end) -> DataFrame:
    """The catalogue snapshot dated ``end``, one row per SKU."""
    return skus.filter(F.col("dt") == F.lit(end)).dropDuplicates(["sku_id"])


def sku_channels(skus: DataFrame, end) -> DataFrame:
    """Channel (self, pop or other) and category path of each current SKU."""
    snap = current_skus(skus, end)
    return snap.select("sku_id", "channel_code", channel_of(F.col("channel_code")).alias("channel"),
                       "spu_id", "shop_id", "status", "cid1", "cid2", "cid3")


def channel_skus(skus: DataFrame, end, channels: tuple[str, ...] = ("self", "pop")) -> DataFrame:
    """Current SKUs of the chosen channels with their categories; 'other' never counts."""
    ch = sku_channels(skus, end)
    wanted = [c for c in channels if c in ("self", "pop")]
    return ch.filter(F.col("channel").isin(*wanted))


def filter_channel(facts: DataFrame, skus: DataFrame, end,
                   channels: tuple[str, ...] = ("self", "pop")) -> DataFrame:
    """Keep facts (order lines or page views) whose SKU is in the current snapshot in one of ``channels``."""
    spread_by = [c for c in ("user_id", "order_ts", "view_ts") if c in facts.columns]
    return join_spread(facts, channel_skus(skus, end, channels).select("sku_id"), "sku_id", "left_semi", spread_by)


def sku_brand_map(attributes: DataFrame, brands: DataFrame) -> DataFrame:
    """One standard brand per own or marketplace SKU.

    The brand attribute value must equal a dictionary name exactly (case,
    spaces and accents count); the lowest matching id wins and
    ``n_brands`` counts the distinct matches.  Unmatched SKUs are absent.
    """
    vals = (attributes.filter((F.col("attr_name") == BRAND_ATTR) & F.col("web_id").isin(0, 1)
                              & F.col("attr_value").isNotNull())
            .select("sku_id", F.col("attr_value").alias("brand_name")))
    matched = vals.join(brands.select("brand_id", "brand_name"), "brand_name", "inner")
    out = matched.groupBy("sku_id").agg(
        F.min(F.struct("brand_id", "brand_name")).alias("b"),
        F.countDistinct("brand_id").alias("n_brands"))
    return out.select("sku_id", F.col("b.brand_id").alias("brand_id"),
                      F.col("b.brand_name").alias("brand_name"), "n_brands")


def subcategory_members(attributes: DataFrame, skus: DataFrame, end,
                        attr_name: str = SUBCATEGORY_ATTR) -> DataFrame:
    """SKUs of each sub-category ``(cid3, attr_value)``; a SKU with two values sits in both."""
    vals = attributes.filter((F.col("attr_name") == attr_name) & F.col("web_id").isin(0, 1)
                             & F.col("attr_value").isNotNull()).select("sku_id", "attr_value")
    snap = current_skus(skus, end).select("sku_id", "cid3")
    return vals.join(snap, "sku_id", "inner").select("cid3", "attr_value", "sku_id").distinct()


def filter_subcategory(facts: DataFrame, members: DataFrame, value: str | None = None) -> DataFrame:
    """Keep facts of SKUs in a sub-category (all sub-categories if ``value`` is None)."""
    m = members if value is None else members.filter(F.col("attr_value") == value)
    return facts.join(m.select("sku_id").distinct(), "sku_id", "left_semi")


def sku_mean_list_price(candidates: DataFrame, skus: DataFrame, end) -> DataFrame:
    """Mean of all non-null listed prices ever recorded, for SKUs of the current snapshot."""
    prices = candidates.filter(F.col("price").isNotNull()).select("sku_id", "price")
    prices = prices.join(current_skus(skus, end).select("sku_id"), "sku_id", "left_semi")
    return prices.groupBy("sku_id").agg(F.avg("price").alias("mean_price"),
                                         F.count("price").alias("n_prices"))


def combine_scopes(results: list[DataFrame], scopes: DataFrame) -> DataFrame:
    """Stack per-scope results and attach each scope's category columns.

    Every result carries ``scope_id``.  A sub-category scope with a
    ``parent_scope_id`` is filed under its parent (its own id kept as
    ``member_scope_id``), so sub-category matrices sit with the category
    they refine.  The scope table is one row per scope and is broadcast.
    """
    if not results:
        raise ValueError("no results to combine")
    stacked = results[0]
    for r in results[1:]:
        stacked = stacked.unionByName(r, allowMissingColumns=True)
    cols = ["scope_id", "cid1", "cid2", "cid3"]
    parent = F.col("parent_scope_id") if "parent_scope_id" in scopes.columns else F.lit(None).cast("string")
    s = scopes.select(*cols, parent.alias("_parent"))
    j = stacked.join(F.broadcast(s), "scope_id", "left")
    return (j.withColumnRenamed("scope_id", "member_scope_id")
             .withColumn("scope_id", F.coalesce("_parent", "member_scope_id")).drop("_parent"))
