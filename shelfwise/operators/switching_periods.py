"""Adjusted switching of several overlapping periods at once.

The year before one month end shares eleven months with the year before the
next, so most lines, baskets and pairs belong to many periods.  Here each
stands once, with an array that has one entry for every period: whether the
row belongs to it (``at``), or a measure within it.  So what is shuffled and
stored does not grow with the number of periods; only the finished matrix
has rows of its own for each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import money
from shelfwise.operators import switching as sw
from shelfwise.sources.storage import materialize


def _each(periods: int, value: Callable[[int], Column]) -> Column:
    """An array of ``value(0)``, ``value(1)`` ... for the periods."""
    return F.array(*[value(i) for i in range(periods)])


def _count(periods: int, flags: str) -> Column:
    """Rows of a group for which each entry of ``flags`` is true."""
    return _each(periods, lambda i: F.count_if(F.col(flags)[i]))


def _any(periods: int, flag: Callable[[int], Column]) -> Column:
    """Whether any row of a group has each flag."""
    return _each(periods, lambda i: F.coalesce(F.max(flag(i)), F.lit(False)))


def period_baskets(lines: DataFrame, periods: int, basket: str = sw.DAY) -> DataFrame:
    """:func:`~shelfwise.operators.switching.basket_table` of every period, where equal rows of several periods are one.

    ``lines`` carry ``item_id`` and ``at``.  All lines of a shopper in a
    category are brought together once, and repeated for the periods only there.
    """
    own = lines.select("cid3", "user_id", "item_id", "order_ts", "parent_order_id", "gross", "at").repartition("cid3", "user_id")
    dated = own.select("*", F.posexplode("at").alias("period", "_in")).filter("_in").drop("at", "_in")
    baskets = sw.basket_table(dated, basket, ["period"])
    alike = [*sw.BASKET_KEY, F.sort_array("items").alias("items"), "basket_gross", F.sort_array("parents").alias("parents"),
             F.sort_array("next_items").alias("next_items"), "next_gross"]
    return baskets.groupBy(*alike).agg(_any(periods, lambda i: F.col("period") == i).alias("at"))


def period_flows(baskets: DataFrame, periods: int) -> DataFrame:
    """Raw ``flow`` per ``(cid3, src, dst)`` in each period; null where a pair has none."""
    return sw.basket_transitions(baskets, ["at"]).groupBy("cid3", "src", "dst").agg(
        _each(periods, lambda i: F.sum(F.when(F.col("at")[i], F.col("contrib")))).alias("flow"))


def period_concentration(baskets: DataFrame, scope: DataFrame, periods: int) -> DataFrame:
    """Complementarity weight ``comp`` of each shopper in each period (see ``shopper_concentration``)."""
    sizes = scope.groupBy("cid3").agg(_count(periods, "inside").alias("n"))
    rows = baskets.select("cid3", "user_id", "at", F.explode("items").alias("_i")).select(
        "cid3", "user_id", "at", F.col("_i.item_id").alias("item_id"), F.col("_i.gross").alias("gross"))
    rows = rows.join(scope, ["cid3", "item_id"]).select(
        "cid3", "user_id", "item_id", "gross", _each(periods, lambda i: F.col("at")[i] & F.col("inside")[i]).alias("at"))
    x = rows.repartition("cid3", "user_id").groupBy("cid3", "user_id", "item_id").agg(
        _each(periods, lambda i: F.sum(F.when(F.col("at")[i], money("gross"))).cast("double")).alias("x"))
    per = x.groupBy("cid3", "user_id").agg(_each(periods, lambda i: F.sum(F.col("x")[i])).alias("s_x"),
                                           _each(periods, lambda i: F.sum(F.col("x")[i] * F.log(F.col("x")[i]))).alias("s_xlnx"))
    comp = _each(periods, lambda i: F.when(F.col("n")[i] > 1, sw.complementarity(sw.theil_index(F.col("n")[i], F.col("s_x")[i], F.col("s_xlnx")[i]))))
    return per.join(sizes, "cid3").select("cid3", "user_id", comp.alias("comp"))


def period_pairs(baskets: DataFrame, concentration: DataFrame, periods: int) -> DataFrame:
    """Baskets that hold both items of a pair (``n_ab``) and its complementarity rate ``cr`` in each period."""
    several = baskets.filter(F.size("items") > 1).join(concentration, ["cid3", "user_id"], "left")
    pairs = sw.basket_pairs(several, ["at", "comp"]).select(
        "cid3", "src", "dst", "at", "comp", (2 * F.col("a") * F.col("b") / F.col("basket_gross")).alias("w"), (F.col("a") + F.col("b")).alias("ab"))
    weight = [F.when(F.col("at")[i], F.col("comp")[i]) for i in range(periods)]
    return pairs.groupBy("cid3", "src", "dst").agg(
        _count(periods, "at").alias("n_ab"),
        _each(periods, lambda i: F.sum(F.col("w") * weight[i]) / F.sum(F.when(weight[i].isNotNull(), F.col("ab")))).alias("cr"))


def order_switching_by_period(lines: DataFrame, periods: int, basket: str = sw.DAY) -> DataFrame:
    """:func:`~shelfwise.operators.switching.order_switching` without limits, for each period as if it were alone.

    ``lines`` carry ``item_id`` and ``at``, an array of ``periods`` flags.
    ``prob_change`` compares with the period before, and is null where the
    pair had no switching then.
    """
    baskets = materialize(period_baskets(lines, periods, basket))
    flows = period_flows(baskets, periods)
    scope = flows.groupBy("cid3", F.col("dst").alias("item_id")).agg(_any(periods, lambda i: F.col("flow")[i] > 0).alias("inside"))
    counted = period_pairs(baskets, period_concentration(baskets, scope, periods), periods)
    sold = baskets.select("cid3", "at", F.explode("items.item_id").alias("item_id")).groupBy("cid3", "item_id").agg(_count(periods, "at").alias("n"))
    orders = (baskets.select("cid3", "at", F.explode("parents").alias("parent")).groupBy("cid3", "parent")
              .agg(_any(periods, lambda i: F.col("at")[i]).alias("at")).groupBy("cid3").agg(_count(periods, "at").alias("n_orders")))
    # A pair's destination receives its flow and so is in scope wherever the flow counts; its source may not be.
    sources = sold.join(scope, ["cid3", "item_id"]).select("cid3", F.col("item_id").alias("src"), F.col("n").alias("n_src"), "inside")
    out = (flows.join(counted, ["cid3", "src", "dst"], "left").join(orders, "cid3")
           .join(sold.select("cid3", F.col("item_id").alias("dst"), F.col("n").alias("n_dst")), ["cid3", "dst"])
           .join(sources, ["cid3", "src"]))

    def measures(i: int) -> Column:
        flow, together = F.col("flow")[i], F.col("n_ab")[i]
        cr = F.coalesce(F.col("cr")[i], F.lit(0.0))
        ci = F.when(together > 0, sw.lift_damping(sw.lift(together, F.col("n_orders")[i], F.col("n_src")[i], F.col("n_dst")[i]))).otherwise(F.lit(0.0))
        final = flow * (1 + cr) * (1 + ci)
        return F.when(F.col("inside")[i] & (flow > 0) & (final > 0), F.struct(flow.alias("raw_flow"), cr.alias("cr"), ci.alias("ci"), final.alias("final_flow")))

    out = out.select("cid3", "src", "dst", _each(periods, measures).alias("m"))
    source = Window.partitionBy("cid3", "src")
    out = out.select("*", _each(periods, lambda i: F.col("m")[i]["final_flow"] / F.sum(F.col("m")[i]["final_flow"]).over(source)).alias("p"))
    change = _each(periods, lambda i: F.col("p")[i] - F.col("p")[i - 1] if i else F.lit(None).cast("double"))
    out = out.select("cid3", F.col("src").alias("src_item_id"), F.col("dst").alias("dst_item_id"),
                     F.posexplode(F.arrays_zip("m", F.col("p"), change.alias("change"))).alias("period", "_v"))
    return out.filter(F.col("_v.m").isNotNull()).select(
        "period", "cid3", "src_item_id", "dst_item_id", "_v.m.*", F.col("_v.p").alias("switching_prob"), F.col("_v.change").alias("prob_change"))
