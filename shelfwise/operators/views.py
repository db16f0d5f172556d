"""Substitution from page views: items and shops viewed in the same visit.

Pairing every view of a visit with every other view (itself included)
gives, for items ``s`` and ``t``, ``sum over visits of n(s) * n(t)``.  So
views are first counted per visit and item, and only those counts are
paired: the join grows with distinct items per visit, not with raw views.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import VIEW_SOURCES
from shelfwise.operators.catalogue import filter_channel
from shelfwise.sources.partitions import as_date

VISIT_KEY = ["cid3", "user_id", "session_id", "source", "view_day"]


def view_window(as_of, days: int = 91) -> tuple[_dt.date, _dt.date]:
    """Inclusive load dates of the ``days`` days before ``as_of``."""
    as_of = as_date(as_of)
    return as_of - _dt.timedelta(days=days), as_of - _dt.timedelta(days=1)


def session_views(views: DataFrame, as_of, days: int = 91, sources: tuple[str, ...] = VIEW_SOURCES,
                  require_user: bool = True) -> DataFrame:
    """Views loaded in ``[as_of - days, as_of)`` with a session id and an allowed source code.

    Adds ``view_day``, the calendar day of the view.  Session and source
    stay separate columns, so their values can never run together.
    """
    start, end = view_window(as_of, days)
    cond = (F.col("dt").between(F.lit(start), F.lit(end)) & F.col("session_id").isNotNull()
            & F.col("source").isin(*sources))
    if require_user:
        cond = cond & F.col("user_id").isNotNull()
    return views.filter(cond).withColumn("view_day", F.to_date("view_ts"))


def session_view_counts(views: DataFrame, skus: DataFrame, end, as_of, days: int = 91,
                        sources: tuple[str, ...] = VIEW_SOURCES) -> DataFrame:
    """Views per visit and SKU for SKUs of the current catalogue's self and pop channels."""
    v = filter_channel(session_views(views, as_of, days, sources), skus, end)
    return v.groupBy(*VISIT_KEY, "sku_id").agg(F.count(F.lit(1)).alias("views"))


def pair_counts(counts: DataFrame, key: list[str], item_col: str, n_col: str = "views",
                group: list[str] | None = None) -> DataFrame:
    """``sum over keys of n(src) * n(dst)`` per ``(group, src, dst)``, diagonal included."""
    group = group if group is not None else ["cid3"]
    left = counts.select(*key, F.col(item_col).alias("src"), F.col(n_col).alias("n1"))
    right = counts.select(*key, F.col(item_col).alias("dst"), F.col(n_col).alias("n2"))
    return (left.join(right, key, "inner")
            .groupBy(*group, "src", "dst").agg(F.sum(F.col("n1") * F.col("n2")).alias("pair_count")))


def with_probabilities(pairs: DataFrame, group: list[str]) -> DataFrame:
    """Add the source total and ``pair_count / src_total`` per group."""
    w = Window.partitionBy(*group, "src")
    return (pairs.withColumn("src_total", F.sum("pair_count").over(w))
            .withColumn("switching_prob", F.col("pair_count") / F.col("src_total")))


def view_switching(counts: DataFrame, item_col: str = "sku_id") -> DataFrame:
    """Co-view switching probabilities per category from visit counts of ``item_col``.

    ``counts`` holds ``VISIT_KEY``, ``item_col`` and ``views``; for brand
    grain, counts of SKUs of one brand are summed per visit first.
    """
    c = counts.groupBy(*VISIT_KEY, item_col).agg(F.sum("views").alias("views"))
    return with_probabilities(pair_counts(c, VISIT_KEY, item_col), ["cid3"])


def brand_view_counts(counts: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Visit counts at brand grain; SKUs without a brand drop out."""
    return counts.join(brand_map.select("sku_id", "brand_id"), "sku_id", "inner")


def subcategory_view_switching(views: DataFrame, skus: DataFrame, members: DataFrame, end, as_of,
                               days: int = 91, sources: tuple[str, ...] = VIEW_SOURCES) -> DataFrame:
    """Co-view switching within each sub-category ``(cid3, value)``.

    A view belongs to every sub-category of its SKU; visits are keyed by
    user, session, source and day within the sub-category.
    """
    v = filter_channel(session_views(views, as_of, days, sources), skus, end)
    m = members.select(F.col("cid3").alias("sub_cid3"), F.col("attr_value").alias("value"), "sku_id")
    vm = v.join(m, "sku_id", "inner")
    key = ["sub_cid3", "value", "user_id", "session_id", "source", "view_day"]
    counts = vm.groupBy(*key, "sku_id").agg(F.count(F.lit(1)).alias("views"))
    pairs = pair_counts(counts, key, "sku_id", group=["sub_cid3", "value"])
    out = with_probabilities(pairs, ["sub_cid3", "value"])
    return out.select(F.col("sub_cid3").alias("cid3"), "value", F.col("src").alias("src_sku_id"),
                      F.col("dst").alias("dst_sku_id"), "pair_count", "switching_prob")


def shop_switching(views: DataFrame, shops: DataFrame, as_of, days: int = 91,
                   sources: tuple[str, ...] = VIEW_SOURCES) -> DataFrame:
    """Listed shops viewed in the same visit, with counts, totals, probabilities and URLs.

    The visit key is session, source, day and category; the user is not
    part of it.  The listed-shop table is a semi-join filter.
    """
    v = session_views(views, as_of, days, sources, require_user=False)
    listed = shops.filter(F.col("listed") == F.lit(True)).select("shop_id").distinct()
    v = v.join(listed, "shop_id", "left_semi")
    key = ["session_id", "source", "view_day", "cid3"]
    counts = v.groupBy(*key, "shop_id").agg(F.count(F.lit(1)).alias("views"))
    pairs = pair_counts(counts, key, "shop_id", group=[])
    out = with_probabilities(pairs, [])
    out = enrich_pairs(out, shops, "src", "dst")
    return out.select(F.col("src").alias("src_shop_id"), F.col("dst").alias("dst_shop_id"),
                      "src_shop_url", "dst_shop_url", "pair_count", "src_total", "switching_prob")


def enrich_pairs(pairs: DataFrame, shops: DataFrame, src: str, dst: str) -> DataFrame:
    """Attach both shops' URLs (NULL when the shop is unknown)."""
    urls = shops.groupBy("shop_id").agg(F.max("shop_url").alias("shop_url"))
    s = urls.select(F.col("shop_id").alias(src), F.col("shop_url").alias(f"{src}_shop_url"))
    d = urls.select(F.col("shop_id").alias(dst), F.col("shop_url").alias(f"{dst}_shop_url"))
    return pairs.join(s, src, "left").join(d, dst, "left")
