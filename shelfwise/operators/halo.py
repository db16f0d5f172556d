"""Halo: how much other spending a product's most loyal customers would take with them.

Per user, ``T`` is net spend over the whole cover (a fixed group of
top-level categories or the category's own), ``L`` the spend in one
category and ``x`` the spend on one SKU.  Core customers make up the top
80% of cumulative spend; within each category the core customers whose
spend depends most on it form the focus segment.  The loss probability
of a SKU (its squared switching diagonal) and each focus customer's
dependence give an expected loss, and from it the halo factor.

The global rankings (all users of a cover, all core users of a category)
use :func:`shelfwise.operators.ranking.ordered_running_total`, so no
single task ever holds a whole cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import GROUP_COVER_CID1, GROUP_COVER_ID, cover_of, money
from shelfwise.operators.catalogue import current_skus
from shelfwise.operators.ranking import ordered_running_total
from shelfwise.operators.skew import join_spread
from shelfwise.sources.storage import materialize

LINE_KEY = ["user_id", "parent_order_id", "sku_id", "order_id", "order_ts"]
SEGMENTS = ("focus", "primary", "other")


def halo_order_lines(lines: DataFrame, skus: DataFrame, start, end,
                     group_cid1: tuple[str, ...] = GROUP_COVER_CID1,
                     group_id: str = GROUP_COVER_ID) -> DataFrame:
    """First-party valid lines with order day in ``[start, end]``, one row per line key.

    Categories come from the current catalogue (lines of SKUs not in it
    drop); among rows sharing a key the greatest ``net`` is kept (NULL only
    if all are NULL).  Adds ``cover_id``.
    """
    day = F.to_date("order_ts")
    base = lines.filter((F.col("valid") == F.lit(True)) & F.col("shop_id").isNull()
                        & F.col("order_ts").isNotNull() & day.between(F.lit(start), F.lit(end)))
    cats = current_skus(skus, end).select("sku_id", "cid1", "cid2", "cid3")
    j = join_spread(base.select(*LINE_KEY, "net"), cats, "sku_id", "inner", ["user_id", "order_ts"])
    out = j.groupBy(*LINE_KEY, "cid1", "cid2", "cid3").agg(F.max("net").alias("net"))
    return out.withColumn("cover_id", cover_of(F.col("cid1"), group_cid1, group_id)).select(
        *LINE_KEY, "net", "cid1", "cid2", "cid3", "cover_id")


def _net(col: str = "net"):
    return money(F.coalesce(F.col(col), F.lit(0.0)))


def cover_spend(halo_lines: DataFrame) -> DataFrame:
    """``T``: each user's net over the cover (NULL net counts 0), as an exact decimal."""
    return halo_lines.groupBy("cover_id", "user_id").agg(F.sum(_net()).alias("T"))


def core_customers(halo_lines: DataFrame, core_share: float = 0.8, n_buckets: int = 64) -> DataFrame:
    """Users ranked by cover spend, with running share of the peak running sum and the core flag.

    Ties are broken by user id.  The denominator is the greatest running
    sum, which exceeds the total when some users net negative; late users
    can then fall back under the threshold and count as core.
    """
    spend = cover_spend(halo_lines)
    r = ordered_running_total(spend, ["cover_id"], "T", ["user_id"], "T", n_buckets=n_buckets)
    share = F.try_divide(F.col("_running").cast("double"), F.col("_peak").cast("double"))
    return r.select("cover_id", "user_id", F.col("T").cast("double").alias("total_net"),
                    share.alias("cum_share")).withColumn("core", F.col("cum_share") <= F.lit(core_share))


def approx_core_customers(halo_lines: DataFrame, core_share: float = 0.8, n_buckets: int = 256,
                          margin: float = 0.01) -> DataFrame:
    """Core flags from bucket totals only, sorting just the buckets that straddle the threshold.

    Users are bucketed by approximate spend quantiles.  A bucket whose
    running-share range lies wholly on one side of ``core_share`` decides
    all its users without sorting; a straddling bucket narrower than
    ``margin`` takes its start's side (every user in it is within
    ``margin`` of the threshold); only wider straddling buckets are sorted.
    """
    # The spend table is read by every pass below; it is stored once.
    spend = materialize(cover_spend(halo_lines).withColumn("_o", F.col("T").cast("double")))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = spend.groupBy("cover_id").agg(F.percentile_approx("_o", probs, 10_000).alias("_bounds"))
    d = spend.join(bounds, "cover_id").withColumn(
        "_bk", F.size(F.filter("_bounds", lambda b: b > F.col("_o")))).drop("_bounds", "_o")
    stats = d.groupBy("cover_id", "_bk").agg(F.sum("T").alias("_bsum"),
                                             F.sum(F.greatest(F.col("T"), F.lit(0))).alias("_bpos"),
                                             F.max("T").alias("_bmax"))
    wb = Window.partitionBy("cover_id").orderBy("_bk")
    whole = Window.partitionBy("cover_id")
    stats = stats.select(
        "cover_id", "_bk", "_bsum", "_bpos",
        F.coalesce(F.sum("_bsum").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_bpos").over(whole).alias("_pos"), F.max("_bmax").over(whole).alias("_maxT"))
    peak = F.when(F.col("_pos") > 0, F.col("_pos")).otherwise(F.col("_maxT")).cast("double")
    # Inside a bucket, sorted descending, the running sum first rises by the
    # bucket's positive spend and then falls, so its range is
    # [min(start, end), start + positive part].
    stats = (stats.withColumn("_s0", F.try_divide(F.col("_off").cast("double"), peak))
             .withColumn("_lo", F.try_divide(F.least(F.col("_off"), F.col("_off") + F.col("_bsum")).cast("double"), peak))
             .withColumn("_hi", F.try_divide((F.col("_off") + F.col("_bpos")).cast("double"), peak)))
    d = d.join(stats.select("cover_id", "_bk", "_off", "_lo", "_hi", "_s0", peak.alias("_cover_peak")),
               ["cover_id", "_bk"])
    decided = (F.col("_hi") <= core_share) | (F.col("_lo") > core_share) | ((F.col("_hi") - F.col("_lo")) <= margin)
    easy = d.filter(decided).withColumn(
        "core", F.when(F.col("_hi") <= core_share, F.lit(True))
        .when(F.col("_lo") > core_share, F.lit(False))
        .otherwise(F.col("_s0") <= core_share))
    # Straddling buckets are ordered exactly, split again if one holds a
    # large group of equal spend.
    hard = ordered_running_total(d.filter(~decided), ["cover_id", "_bk"], "T", ["user_id"], "T",
                                 materialize_input=False)
    running = F.col("_off") + F.col("_running")
    hard = hard.withColumn("core", F.try_divide(running.cast("double"), F.col("_cover_peak")) <= core_share)
    cols = ["cover_id", "user_id", F.col("T").cast("double").alias("total_net"), "core"]
    return easy.select(*cols).unionByName(hard.select(*cols))


def category_affinity(halo_lines: DataFrame, core: DataFrame) -> DataFrame:
    """For core users: spend, baskets and orders per SKU and category, and the category's share of ``T``."""
    core_users = core.filter("core").select("cover_id", "user_id", F.col("total_net").alias("cover_net"))
    lines = halo_lines.join(core_users, ["cover_id", "user_id"], "inner")
    per_sku = lines.groupBy("cid3", "user_id", "sku_id").agg(
        F.sum(_net()).alias("_x"), F.countDistinct("parent_order_id").alias("n_baskets"),
        F.countDistinct("order_id").alias("n_orders"), F.first("cover_net").alias("cover_net"))
    w = Window.partitionBy("cid3", "user_id")
    out = per_sku.withColumn("_L", F.sum("_x").over(w))
    return out.select("cid3", "user_id", "sku_id", F.col("_x").cast("double").alias("x"), "n_baskets",
                      "n_orders", F.col("_L").cast("double").alias("category_net"), "cover_net",
                      F.try_divide(F.col("_L").cast("double"), F.col("cover_net")).alias("share"))


def customer_segments(affinity: DataFrame, focus_share: float = 0.05,
                      n_buckets: int = 64) -> DataFrame:
    """Focus and primary segments of each category's core customers.

    Users rank by category share of cover spend, descending, ties sharing
    a rank; a user is focus if the rank is within ``focus_share`` of the
    category's core users.
    """
    users = affinity.select("cid3", "user_id", "share").distinct()
    r = ordered_running_total(users, ["cid3"], "share", ["user_id"], None, n_buckets=n_buckets)
    focus = F.col("_rank") <= F.lit(focus_share) * F.col("_count")
    return r.select("cid3", "user_id", "share", F.col("_rank").cast("long").alias("share_rank"),
                    F.when(focus, F.lit("focus")).otherwise(F.lit("primary")).alias("segment"))


def segment_sales(halo_lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Sales, buyers and sales per buyer by SKU and segment, and their total.

    Users not listed in ``segments`` for a category are 'other'.  A
    segment without buyers has NULL values, so the total is NULL too.
    """
    seg = segments.select("cid3", "user_id", "segment")
    lines = halo_lines.join(seg, ["cid3", "user_id"], "left").withColumn(
        "segment", F.coalesce("segment", F.lit("other")))
    piv = lines.groupBy("cid3", "sku_id").pivot("segment", list(SEGMENTS)).agg(
        F.sum(_net()).cast("double").alias("sales"), F.countDistinct("user_id").alias("buyers"))
    cols = ["cid3", "sku_id"]
    for s in SEGMENTS:
        buyers = F.when(F.col(f"{s}_buyers") > 0, F.col(f"{s}_buyers"))
        sales = F.when(buyers.isNotNull(), F.col(f"{s}_sales"))
        cols += [sales.alias(f"{s}_sales"), buyers.cast("long").alias(f"{s}_buyers"),
                 F.try_divide(sales, buyers).alias(f"{s}_avg")]
    out = piv.select(*cols)
    return out.withColumn("total_sales", F.col("focus_sales") + F.col("primary_sales") + F.col("other_sales"))


def loss_probability(switching: DataFrame, sales: DataFrame) -> DataFrame:
    """Per category and SKU sold, the probability its spend is lost if delisted.

    ``s`` is the switching diagonal squared; a SKU without a diagonal takes
    the sales-weighted mean of ``s`` over its category's SKUs that have one.
    ``switching`` has ``cid3``, ``src_item_id``, ``dst_item_id`` and
    ``switching_prob``; ``sales`` has ``cid3``, ``sku_id`` and ``total_sales``.
    """
    diag = (switching.filter(F.col("src_item_id") == F.col("dst_item_id"))
            .select("cid3", F.col("src_item_id").alias("sku_id"), F.col("switching_prob").alias("diagonal")))
    s = sales.select("cid3", "sku_id", "total_sales").join(diag, ["cid3", "sku_id"], "left")
    s = s.withColumn("_sq", F.col("diagonal") * F.col("diagonal"))
    fallback = (s.filter(F.col("_sq").isNotNull() & F.col("total_sales").isNotNull())
                .groupBy("cid3").agg(F.try_divide(F.sum(F.col("_sq") * F.col("total_sales")),
                                                  F.sum("total_sales")).alias("_fallback")))
    s = s.join(fallback, "cid3", "left")
    return s.select("cid3", "sku_id", "diagonal",
                    F.coalesce("_sq", "_fallback").alias("loss_prob"),
                    F.col("_sq").isNull().alias("fallback"))


def expected_loss(affinity: DataFrame, segments: DataFrame, loss: DataFrame) -> DataFrame:
    """Expected cover spend lost per focus user and SKU if the SKU goes.

    ``d = s x``, ``p = d / L``, ``f = p T + (1 - p) d``, ``m = sum(d) / sum(x)``
    and ``loss = m (f / sum(f)) T``, sums running over the user's SKUs in
    the category.
    """
    focus = segments.filter(F.col("segment") == "focus").select("cid3", "user_id")
    a = affinity.join(focus, ["cid3", "user_id"], "inner")
    a = a.join(loss.select("cid3", "sku_id", "loss_prob"), ["cid3", "sku_id"], "left")
    d = F.col("loss_prob") * F.col("x")
    a = a.withColumn("d", d).withColumn("p", F.try_divide(F.col("d"), F.col("category_net")))
    a = a.withColumn("f", F.col("p") * F.col("cover_net") + (1 - F.col("p")) * F.col("d"))
    w = Window.partitionBy("cid3", "user_id")
    a = (a.withColumn("m", F.try_divide(F.sum("d").over(w), F.sum("x").over(w)))
          .withColumn("_sf", F.sum("f").over(w)))
    a = a.withColumn("expected_loss", F.col("m") * F.try_divide(F.col("f"), F.col("_sf")) * F.col("cover_net"))
    return a.select("cid3", "user_id", "sku_id", "x", "loss_prob", "d", "p", "f", "m", "expected_loss")


def halo_factor(losses: DataFrame, sales: DataFrame, fill_segments: bool = False) -> DataFrame:
    """Per category and SKU: ``alpha = sum(loss) / sum(d)`` (default 1) and the halo factor.

    ``halo = (alpha focus + primary + other) / total`` when ``alpha > 1`` and
    focus and total sales are positive, else 1.  With ``fill_segments`` a
    segment without buyers counts 0 instead of making the total NULL.
    """
    alpha = losses.groupBy("cid3", "sku_id").agg(
        F.try_divide(F.sum("expected_loss"), F.sum("d")).alias("alpha"))
    s = sales
    if fill_segments:
        for seg in SEGMENTS:
            s = s.withColumn(f"{seg}_sales", F.coalesce(f"{seg}_sales", F.lit(0.0)))
        s = s.withColumn("total_sales", F.col("focus_sales") + F.col("primary_sales") + F.col("other_sales"))
    j = s.join(alpha, ["cid3", "sku_id"], "left")
    j = j.withColumn("alpha", F.when(F.col("alpha").isNull() | F.isnan("alpha"), F.lit(1.0)).otherwise(F.col("alpha")))
    ok = (F.col("alpha") > 1) & (F.col("focus_sales") > 0) & (F.col("total_sales") > 0)
    halo = (F.col("alpha") * F.col("focus_sales") + F.col("primary_sales") + F.col("other_sales")) / F.col("total_sales")
    return j.withColumn("halo_factor", F.when(ok, halo).otherwise(F.lit(1.0)))


def combine_halo(halo: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """Loyalty halo with four supplied components (existing or new customers, inside or outside the cover).

    Missing components are 0.
    """
    names = ["old_user_halo_outside", "old_user_new_halo_within", "new_user_halo_outside", "new_user_halo_within"]
    base = halo.select("cid3", "sku_id", F.col("halo_factor").alias("loyal_halo"), "cid1", "cid2")
    if components is None:
        out = base
        for n in names:
            out = out.withColumn(n, F.lit(0.0))
    else:
        out = base.join(components.select("sku_id", *names), "sku_id", "left").fillna(0.0, subset=names)
    return out.select("cid3", "sku_id", "loyal_halo", *names, "cid1", "cid2")
