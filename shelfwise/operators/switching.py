"""Substitution from consecutive baskets: where a shopper's next basket goes.

A basket is one user's lines of one category on one calendar day, or of
one order (see :data:`ORDER`).  For
each item of a basket (amount ``a`` of basket total ``A``) and each item
of the same user's next basket in that category (``b`` of ``B``) the
transition adds ``(a/A)(b/B)(A+B)`` to ``flow(src, dst)``.  Flows can be
damped by how complementary the two items are (entropy ratio ``cr``) and
how often they share a basket (lift ``ci``) before being normalised into
switching probabilities per source item.

Scale notes: adjacency is found on the table of distinct baskets, where a
user has at most one row per day and category, so the ``lead`` window is
bounded by the number of days in the window; the transition itself is an
equi join on ``(cid3, user, day)``, which spreads hot users and hot items
over many tasks and lets adaptive execution split any skewed key.  Keys
name the user or item before the category: rows are sorted by them, and
numbers that differ are compared far faster than category codes that don't.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import money, money_sum
from shelfwise.operators.catalogue import current_skus, filter_channel, sku_brand_map
from shelfwise.operators.ranking import ordered_running_total
from shelfwise.sources.storage import materialize

BASKET_KEY = ["cid3", "user_id", "basket_day"]

# What makes one basket and orders a user's baskets in time.
DAY, ORDER = "day", "order"


def basket_mark(basket: str) -> Column:
    """The calendar day, or the order's time and then its number."""
    return {DAY: F.to_date("order_ts"), ORDER: F.struct("order_ts", "parent_order_id")}[basket]


# ---------------------------------------------------------------- selection

def sold_lines(lines: DataFrame, skus: DataFrame, start, end,
               channels: tuple[str, ...] = ("self", "pop")) -> DataFrame:
    """Valid lines loaded in ``[start, end]`` with a timestamp and a current SKU of the chosen channels.

    Guests and lines without quantity or gross are still in: shoppers and
    items are judged by all of them.
    """
    out = lines.filter((F.col("valid") == F.lit(True)) & F.col("dt").between(F.lit(start), F.lit(end))
                       & F.col("order_ts").isNotNull())
    return filter_channel(out, skus, end, channels)


def usable_lines(sold: DataFrame) -> DataFrame:
    """Lines of known users with positive quantity and gross."""
    return sold.filter((F.col("user_id") != -1) & (F.col("qty") > 0) & (F.col("gross") > 0))


def switching_lines(lines: DataFrame, skus: DataFrame, start, end, non_promo: bool = False,
                    full_price_ratio: float = 0.95,
                    channels: tuple[str, ...] = ("self", "pop")) -> DataFrame:
    """Order lines that enter a switching analysis: the usable ones of :func:`sold_lines`.

    ``non_promo`` keeps only lines sold at ``full_price_ratio`` of gross or more.
    """
    out = usable_lines(sold_lines(lines, skus, start, end, channels))
    if non_promo:
        out = out.filter(F.col("net").isNotNull() & (F.col("net") >= F.lit(full_price_ratio) * F.col("gross")))
    return out


def with_item(lines: DataFrame, grain: str = "sku", brand_map: DataFrame | None = None) -> DataFrame:
    """Add ``item_id``: the SKU itself, or its standard brand (unmapped SKUs drop out)."""
    if grain == "sku":
        return lines.withColumn("item_id", F.col("sku_id"))
    if grain == "brand":
        if brand_map is None:
            raise ValueError("brand grain needs the SKU brand map")
        return lines.join(brand_map.select("sku_id", F.col("brand_id").alias("item_id")), "sku_id", "inner")
    raise ValueError(f"unknown grain {grain!r}")


def item_map(skus: DataFrame, end, grain: str = "sku", brand_map: DataFrame | None = None) -> DataFrame:
    """``(sku_id, item_id, item_name, item_type)`` for the current catalogue at a grain.

    SKU grain maps each SKU to itself; brand grain to its standard brand
    (SKUs without one are absent).
    """
    snap = current_skus(skus, end).select("sku_id", "sku_name")
    if grain == "sku":
        return snap.select("sku_id", F.col("sku_id").alias("item_id"), F.col("sku_name").alias("item_name"),
                           F.lit("sku").alias("item_type"))
    if brand_map is None:
        raise ValueError("brand grain needs the SKU brand map")
    return snap.join(brand_map.select("sku_id", "brand_id", "brand_name"), "sku_id", "inner").select(
        "sku_id", F.col("brand_id").alias("item_id"), F.col("brand_name").alias("item_name"),
        F.lit("brand").alias("item_type"))


def brand_items(lines: DataFrame, attributes: DataFrame, brands: DataFrame) -> DataFrame:
    """Lines at brand grain through the SKU brand map."""
    return with_item(lines, "brand", sku_brand_map(attributes, brands))


def head_products(lines: DataFrame, head_share: float = 0.8, item_col: str = "sku_id") -> DataFrame:
    """Best sellers per category that together hold at most ``head_share`` of units.

    SKUs are ordered by units descending, ties by id; the SKU whose
    running share first exceeds ``head_share`` is dropped, as is every SKU
    after it.  The running share is computed without a one-task window per
    category (see :mod:`shelfwise.operators.ranking`).
    """
    units = lines.groupBy("cid3", item_col).agg(F.sum("qty").alias("units"))
    ranked = ordered_running_total(units, ["cid3"], "units", [item_col], "units")
    out = ranked.withColumn("cum_share", F.try_divide(F.col("_running"), F.col("_total")))
    return out.filter(F.col("cum_share") <= F.lit(head_share)).select("cid3", item_col, "units", "cum_share")


def eligible_items(lines: DataFrame, start, min_sales: float = 0.0, min_weeks: int = 1,
                   item_col: str = "sku_id") -> DataFrame:
    """Items with gross above ``min_sales`` and at least ``min_weeks`` selling weeks.

    Week ``w`` is ``ceil((days since start + 1) / 7)``, counted from the
    analysis start rather than the calendar; a week sells if one of its
    days has positive summed gross.
    """
    daily = (lines.withColumn("day", F.to_date("order_ts"))
             .groupBy("cid3", item_col, "day").agg(F.sum(money("gross")).alias("g")))
    week = F.ceil((F.datediff(F.col("day"), F.lit(start)) + 1) / 7)
    per = daily.groupBy("cid3", item_col).agg(
        F.sum("g").cast("double").alias("total_gross"),
        F.countDistinct(F.when(F.col("g") > 0, week)).alias("selling_weeks"))
    return per.filter((F.col("total_gross") > F.lit(min_sales)) & (F.col("selling_weeks") >= min_weeks))


def eligible_shoppers(lines: DataFrame, min_orders: int = 1, max_orders: int | None = None) -> DataFrame:
    """Known users whose number of distinct parent orders per category is within the bounds."""
    per = lines.filter(F.col("user_id") != -1).groupBy("cid3", "user_id").agg(
        F.countDistinct("parent_order_id").alias("n_orders"))
    cond = F.col("n_orders") >= min_orders
    if max_orders is not None:
        cond = cond & (F.col("n_orders") <= max_orders)
    return per.filter(cond)


# ------------------------------------------------------------------ baskets

def basket_items(lines: DataFrame) -> DataFrame:
    """Units and gross per ``(cid3, user, basket_day, item)``."""
    return (lines.withColumn("basket_day", F.to_date("order_ts"))
            .groupBy(*BASKET_KEY, "item_id")
            .agg(F.sum("qty").alias("units"), money_sum("gross").alias("gross")))


def _item_sums(rows: Column) -> Column:
    """One entry per item of a basket, with its gross over all of the basket's orders."""
    ids = F.array_distinct(rows["item_id"])
    total = lambda i: F.aggregate(F.filter(rows, lambda r: r["item_id"].eqNullSafe(i)), F.lit(None).cast("decimal(38,2)"),
                                  lambda s, r: F.coalesce((s + r["_g"]).cast("decimal(38,2)"), s, r["_g"].cast("decimal(38,2)")))
    entry = lambda i, gross: F.struct(i.alias("item_id"), gross.cast("double").alias("gross"))
    # Nearly all baskets hold an item in one order only, and keep their rows as they are.
    return F.when(F.size(ids) == F.size(rows), F.transform(rows, lambda r: entry(r["item_id"], r["_g"]))).otherwise(
        F.transform(ids, lambda i: entry(i, total(i))))


def basket_table(lines: DataFrame, basket: str = DAY, apart: list[str] | None = None) -> DataFrame:
    """One row per basket: its items with their gross, its total, its parent orders, its number and the next basket.

    The item list of a basket is bounded by what one user buys in one
    category at a time, and the ``lead`` window runs over one user's
    baskets in one category.  Every switching measure is derived from this
    one table, so the order lines are read and aggregated once.  Lines that
    differ in a column of ``apart`` belong to separate analyses.
    """
    apart = apart or []
    key = ["user_id", "cid3", *apart, "basket"]
    # Plain sums per order come first, as they are far cheaper than sets of orders per item.
    items = (lines.withColumn("basket", basket_mark(basket)).groupBy(*key, "item_id", "parent_order_id")
             .agg(F.sum(money("gross")).alias("_g"), F.min(F.to_date("order_ts")).alias("_day")))
    baskets = items.groupBy(*key).agg(
        F.collect_list(F.struct("item_id", "_g")).alias("_rows"), F.sum("_g").cast("double").alias("basket_gross"),
        F.min("_day").alias("basket_day"), F.collect_set("parent_order_id").alias("parents"))
    baskets = baskets.withColumn("items", _item_sums(F.col("_rows")))
    w = Window.partitionBy("user_id", "cid3", *apart).orderBy("basket")
    return baskets.select(
        *BASKET_KEY, *apart, "items", "basket_gross", "parents", F.row_number().over(w).cast("long").alias("basket_no"),
        F.lead("items").over(w).alias("next_items"), F.lead("basket_gross").over(w).alias("next_gross"))


def sequence_baskets(items: DataFrame) -> DataFrame:
    """One row per basket with its total, its number in the user's order and the next basket's day."""
    baskets = items.groupBy(*BASKET_KEY).agg(F.sum(money("gross")).cast("double").alias("basket_gross"))
    w = Window.partitionBy("cid3", "user_id").orderBy("basket_day")
    return (baskets.withColumn("basket_no", F.row_number().over(w).cast("long"))
            .withColumn("next_day", F.lead("basket_day").over(w)))


def user_baskets(items: DataFrame, baskets: DataFrame) -> DataFrame:
    """Items of each basket with its number and total."""
    return items.join(baskets.select(*BASKET_KEY, "basket_no", "basket_gross"), BASKET_KEY, "inner").select(
        "cid3", "user_id", "basket_no", F.col("item_id").alias("sku_id"), "basket_day",
        "units", "gross", "basket_gross")


def basket_item_rows(baskets: DataFrame) -> DataFrame:
    """The basket table exploded back to one row per basket and item."""
    e = baskets.select(*BASKET_KEY, "basket_no", "basket_gross", F.explode("items").alias("_i"))
    return e.select(*BASKET_KEY, "basket_no", "basket_gross", F.col("_i.item_id").alias("item_id"),
                    F.col("_i.gross").alias("gross"))


# -------------------------------------------------------------------- flows

def basket_transitions(baskets: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """What each item of a basket and each of the next basket add to their flow (``contrib``), with both amounts.

    Columns of ``keep`` stay.
    """
    keep = keep or []
    b = baskets.filter(F.col("next_items").isNotNull()).select(
        "cid3", *keep, F.explode("items").alias("_s"), "next_items", "basket_gross", "next_gross")
    b = b.select("cid3", *keep, "_s", F.explode("next_items").alias("_d"), "basket_gross", "next_gross")
    a, bb = F.col("_s.gross"), F.col("_d.gross")
    ta, tb = F.col("basket_gross"), F.col("next_gross")
    contrib = (a / ta) * (bb / tb) * (ta + tb)
    return b.select("cid3", *keep, F.col("_s.item_id").alias("src"), F.col("_d.item_id").alias("dst"),
                    contrib.alias("contrib"), a.alias("a"), bb.alias("b"))


def spend_flows(baskets: DataFrame) -> DataFrame:
    """Raw flow and amounts per ``(cid3, src, dst)`` over consecutive baskets.

    Each basket's items are crossed with the next basket's items (both
    lists belong to one user and are bounded), then summed per pair with a
    partial aggregate before the shuffle.  Returns ``flow``,
    ``src_amount`` (sum of ``a``) and ``dst_amount`` (sum of ``b``);
    ``src = dst`` is included.
    """
    return basket_transitions(baskets).groupBy("cid3", "src", "dst").agg(
        F.sum("contrib").alias("flow"), F.sum("a").alias("src_amount"), F.sum("b").alias("dst_amount"))


def switching_scope(flows: DataFrame, eligible: DataFrame | None = None,
                    item_col: str = "sku_id") -> DataFrame:
    """Items that receive positive flow as a destination, optionally also eligible."""
    scope = flows.filter(F.col("flow") > 0).select("cid3", F.col("dst").alias("item_id")).distinct()
    if eligible is not None:
        scope = scope.join(eligible.select("cid3", F.col(item_col).alias("item_id")), ["cid3", "item_id"], "left_semi")
    return scope


def _in_scope(df: DataFrame, scope: DataFrame, col: str) -> DataFrame:
    s = scope.select("cid3", F.col("item_id").alias(col))
    return df.join(s, [col, "cid3"], "left_semi")


def normalise_flows(flows: DataFrame, eligible: DataFrame | None = None, flow_col: str = "flow") -> DataFrame:
    """Keep in-scope pairs with positive flow; add the source total and probability.

    An item is in scope if it receives positive raw ``flow`` as a
    destination from any source (and is eligible, when ``eligible`` with
    ``cid3``, ``item_id`` is given).  Each flow row is keyed by its source
    and each positive flow also emits a marker keyed by its destination,
    so one window over ``(cid3, item)`` tells whether the source is in
    scope and totals its kept flows: ``flows`` is read once.  The window
    holds one item's destinations, bounded by the items of a category.
    """
    f = flows
    if eligible is not None:
        el = eligible.select("cid3", "item_id").distinct().withColumn("_ok", F.lit(True))
        f = (f.join(el.select("cid3", F.col("item_id").alias("src"), F.col("_ok").alias("_src_ok")), ["cid3", "src"], "left")
              .join(el.select("cid3", F.col("item_id").alias("dst"), F.col("_ok").alias("_dst_ok")), ["cid3", "dst"], "left"))
    else:
        f = f.withColumn("_src_ok", F.lit(True)).withColumn("_dst_ok", F.lit(True))
    roles = F.when(F.col("flow") > 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    t = f.withColumn("_role", F.explode(roles))
    t = t.withColumn("_key", F.when(F.col("_role") == 0, F.col("src")).otherwise(F.col("dst")))
    w = Window.partitionBy("_key", "cid3")
    marker = (F.col("_role") == 1) & F.coalesce(F.col("_dst_ok"), F.lit(False))
    keep = ((F.col("_role") == 0) & (F.col(flow_col) > 0) & (F.col("flow") > 0)
            & F.coalesce(F.col("_src_ok"), F.lit(False)) & F.coalesce(F.col("_dst_ok"), F.lit(False)))
    t = (t.withColumn("_in", F.max(marker.cast("int")).over(w))
          .withColumn("_keep", keep & (F.col("_in") == 1)))
    t = t.withColumn("src_total", F.sum(F.when(F.col("_keep"), F.col(flow_col))).over(w))
    out = t.filter("_keep").withColumn("switching_prob", F.col(flow_col) / F.col("src_total"))
    return out.drop("_role", "_key", "_in", "_keep", "_src_ok", "_dst_ok")


def unadjusted_switching(lines: DataFrame, id_name: str = "sku") -> DataFrame:
    """Switching probabilities before any adjustment, from lines carrying ``item_id``."""
    out = normalise_flows(spend_flows(basket_table(lines)))
    return out.select("cid3", F.col("src").alias(f"src_{id_name}_id"), F.col("dst").alias(f"dst_{id_name}_id"),
                      "flow", "switching_prob")


# -------------------------------------------------------------- adjustments

def theil_index(n_items: Column, s_x: Column, s_xlnx: Column) -> Column:
    """Theil index over ``n_items``, from the sums of ``x`` and of ``x ln x`` (see :func:`shopper_concentration`)."""
    nn = n_items.cast("double")
    return ((nn / s_x) * s_xlnx + nn * (F.log(nn) - F.log(s_x))) / (nn * F.log(nn))


def complementarity(theil: Column) -> Column:
    """The weight ``comp`` that follows from a Theil index."""
    return (1 - 2 * theil) / (2 * theil * theil - 2 * theil + 1)


def shopper_concentration(baskets: DataFrame, scope: DataFrame) -> DataFrame:
    """Theil index of each user's in-scope spend and the complementarity weight.

    With ``n`` in-scope items in the category, ``mu = sum(x) / n`` and
    ``t = sum((x/mu) ln(x/mu)) / (n ln n)``; ``comp = (1 - 2t) / (2t^2 - 2t + 1)``.
    The sum is expanded to ``(n/S) sum(x ln x) + n (ln n - ln S)`` so one
    grouped aggregate computes it.  Categories with one in-scope item give
    no row.
    """
    n = scope.groupBy("cid3").agg(F.count(F.lit(1)).alias("n_items"))
    rows = _in_scope(basket_item_rows(baskets), scope, "item_id")
    ux = rows.groupBy("cid3", "user_id", "item_id").agg(F.sum(money("gross")).cast("double").alias("x"))
    per = ux.groupBy("cid3", "user_id").agg(F.sum("x").alias("s_x"), F.sum(F.col("x") * F.log("x")).alias("s_xlnx"))
    per = per.join(n, "cid3", "inner").filter(F.col("n_items") > 1)
    out = per.withColumn("theil", theil_index(F.col("n_items"), F.col("s_x"), F.col("s_xlnx")))
    out = out.withColumn("comp", complementarity(F.col("theil")))
    return out.select("cid3", "user_id", "n_items", "theil", "comp")


def basket_pairs(baskets: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Ordered pairs of different items sharing a basket, with both amounts and the basket total.

    Cost is quadratic in basket size, which is bounded by what one user
    buys in one category on one day; single-item baskets give no pair.
    Columns of ``keep`` stay.
    """
    key = [*BASKET_KEY, *(keep or [])]
    b = baskets.filter(F.size("items") > 1).select(
        *key, "basket_gross", F.explode("items").alias("_s"), "items")
    b = b.select(*key, "basket_gross", "_s", F.explode("items").alias("_d"))
    return b.filter(F.col("_s.item_id") != F.col("_d.item_id")).select(
        *key, F.col("_s.item_id").alias("src"), F.col("_s.gross").alias("a"),
        F.col("_d.item_id").alias("dst"), F.col("_d.gross").alias("b"), "basket_gross")


def entropy_ratio(pairs: DataFrame, concentration: DataFrame, scope: DataFrame) -> DataFrame:
    """Complementarity rate of each in-scope pair bought together.

    ``cr = sum(2ab/T * comp) / sum(a + b)`` over the baskets holding both.
    """
    p = _in_scope(_in_scope(pairs, scope, "src"), scope, "dst")
    p = p.join(concentration.select("cid3", "user_id", "comp"), ["cid3", "user_id"], "inner")
    w = 2 * F.col("a") * F.col("b") / F.col("basket_gross")
    return p.groupBy("cid3", "src", "dst").agg(
        (F.sum(w * F.col("comp")) / F.sum(F.col("a") + F.col("b"))).alias("cr"))


def pair_counts(pairs: DataFrame, concentration: DataFrame | None = None) -> DataFrame:
    """Baskets that hold both items of a pair and, given shoppers' concentration, the pair's complementarity rate.

    Within the scope that ``concentration`` was made for, the rate is that
    of :func:`entropy_ratio`; both measures take one pass over the pairs.
    """
    if concentration is None:
        return pairs.groupBy("cid3", "src", "dst").agg(F.count(F.lit(1)).alias("n_ab"))
    p = pairs.join(concentration.select("cid3", "user_id", "comp"), ["user_id", "cid3"], "left")
    rate = F.sum(2 * F.col("a") * F.col("b") / F.col("basket_gross") * F.col("comp")) / F.sum(
        F.when(F.col("comp").isNotNull(), F.col("a") + F.col("b")))
    return p.groupBy("cid3", "src", "dst").agg(F.count(F.lit(1)).alias("n_ab"), rate.alias("cr"))


def lift(n_ab: Column, n_orders: Column, n_src: Column, n_dst: Column) -> Column:
    """How much more often two items share a basket than chance."""
    return n_ab.cast("double") * n_orders / (n_src.cast("double") * n_dst)


def lift_damping(value: Column) -> Column:
    """The damping ``ci`` that follows from a lift."""
    return F.least(F.lit(0.0), (1 - value ** 2) / (1 + value ** 2))


def basket_lift(baskets: DataFrame, counted: DataFrame) -> DataFrame:
    """``counted`` pairs (see :func:`pair_counts`) with their lift and the damping ``ci`` derived from it.

    ``lift = n_ab N / (n_a n_b)`` with basket counts and ``N`` the distinct
    parent orders of the category's lines in the analysis (at brand grain,
    the lines of SKUs that have a brand); ``ci = min(0, (1 - lift^2) / (1 + lift^2))``.
    """
    na = basket_item_rows(baskets).groupBy("cid3", "item_id").agg(F.count(F.lit(1)).alias("n_a"))
    big_n = (baskets.select("cid3", F.explode("parents").alias("parent_order_id")).distinct()
             .groupBy("cid3").agg(F.count(F.lit(1)).alias("n_orders")))
    j = (counted.join(na.select("cid3", F.col("item_id").alias("src"), F.col("n_a").alias("n_src")), ["src", "cid3"])
         .join(na.select("cid3", F.col("item_id").alias("dst"), F.col("n_a").alias("n_dst")), ["dst", "cid3"])
         .join(big_n, "cid3"))
    j = j.withColumn("lift", lift(F.col("n_ab"), F.col("n_orders"), F.col("n_src"), F.col("n_dst")))
    return j.withColumn("ci", lift_damping(F.col("lift"))).drop("n_src", "n_dst", "n_orders")


def order_switching(lines: DataFrame, start, min_sales: float | None = None, min_weeks: int | None = None,
                    adjust_entropy: bool = True, adjust_lift: bool = True,
                    scope_label: str | None = None, sold: DataFrame | None = None, basket: str = DAY) -> DataFrame:
    """The published switching matrix with both adjustments, as a detail table.

    ``lines`` carry ``item_id``.  With ``min_sales`` above 0 or
    ``min_weeks`` above 1 the switching scope is restricted to eligible
    items (see :func:`eligible_items`), judged by ``sold`` if given and else
    by ``lines``; items outside it stay in baskets and basket totals.  All
    else is derived from one basket table.  Columns:
    destination, source, both amounts, raw flow, ``cr``, entropy-adjusted
    flow, ``ci``, final flow, source total, probability, category and model.
    """
    # Flows, within-basket pairs, concentration, lift and eligibility all
    # read the basket table; a reliable checkpoint (shared folder) stores it
    # once instead of re-reading and re-aggregating the order lines for
    # each of them, and retries after a lost executor re-read its files.
    baskets = materialize(basket_table(lines, basket))
    flows = spend_flows(baskets)
    eligible = None
    if (min_sales or 0) > 0 or (min_weeks or 1) > 1:  # every item sold for money in some week passes lower limits
        rows = basket_item_rows(baskets).withColumnRenamed("basket_day", "order_ts") if sold is None else sold
        eligible = eligible_items(rows, start, min_sales or 0.0, min_weeks or 1, item_col="item_id")
    out = flows
    if adjust_entropy or adjust_lift:
        conc = shopper_concentration(baskets, switching_scope(flows, eligible, item_col="item_id")) if adjust_entropy else None
        out = out.join(basket_lift(baskets, pair_counts(basket_pairs(baskets), conc)), ["src", "dst", "cid3"], "left")
    out = (out.withColumn("cr", F.coalesce("cr", F.lit(0.0)) if adjust_entropy else F.lit(0.0))
           .withColumn("ci", F.coalesce("ci", F.lit(0.0)) if adjust_lift else F.lit(0.0))
           .withColumn("entropy_flow", F.col("flow") * (1 + F.col("cr")))
           .withColumn("final_flow", F.col("entropy_flow") * (1 + F.col("ci"))))
    el = None if eligible is None else eligible.select("cid3", "item_id")
    out = normalise_flows(out, el, "final_flow")
    return out.select(
        F.col("dst").alias("dst_item_id"), F.col("src").alias("src_item_id"),
        "src_amount", "dst_amount", F.col("flow").alias("raw_flow"), "cr", "entropy_flow", "ci",
        "final_flow", "src_total", "switching_prob", "cid3",
        F.lit(scope_label or "order").alias("model"))


def eligible_order_switching(sold: DataFrame, start, to_items: Callable[[DataFrame], DataFrame] = with_item,
                             min_sales: float = 0.0, min_weeks: int = 1, head_share: float = 1.0,
                             min_orders: int = 1, max_orders: int | None = None, basket: str = DAY) -> DataFrame:
    """:func:`order_switching` of eligible products, items and shoppers of :func:`sold_lines`.

    Shoppers count by their orders of any product in a category.  With a
    ``head_share`` below 1, only best sellers (see :func:`head_products`)
    stay, and items need more than ``min_sales`` of gross and ``min_weeks``
    selling weeks among their lines, guests' included.  The defaults
    leave nothing out.
    """
    shoppers = eligible_shoppers(sold, min_orders, max_orders).select("cid3", "user_id")
    if head_share < 1:
        sold = sold.join(head_products(sold, head_share).select("cid3", "sku_id"), ["cid3", "sku_id"], "left_semi")
    lines = usable_lines(sold)
    if min_orders > 1 or max_orders is not None:
        lines = lines.join(shoppers, ["cid3", "user_id"], "left_semi")
    # Without limits every item of a basket is eligible, which needs no second look at the lines.
    judged = to_items(sold) if min_sales > 0 or min_weeks > 1 else None
    return order_switching(to_items(lines), start, min_sales, min_weeks, sold=judged, basket=basket)
