"""In which order products can go so that each step loses the least sales.

A product that goes loses the share of its demand that its buyers would not
spend on anything else.  The rest moves to the products still listed, along
the switching matrix, so later losses depend on all earlier ones.  That makes
the order of one category a chain of steps; categories run side by side.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Losses this close to the least count as equal to it; the smallest id goes first then.
TIE = 1e-9


def delisting_order(ids: np.ndarray, sales: np.ndarray, kept: np.ndarray, ends: np.ndarray,
                    partners: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Steps of one category: when each product goes, and its demand and loss then.

    ``kept`` is the share of demand that leaves with a product.  Product
    ``i``'s demand otherwise moves to ``partners[ends[i]:ends[i + 1]]`` (places
    in ``ids``) by their ``weights``, as far as they are still listed.

    Demand only grows and partners only go, so a product's loss never falls
    while it is listed.  A queue may therefore hold losses that are out of
    date, as long as they are renewed when they come to the front.
    """
    count = len(ids)
    demand, listed = sales.astype(float), np.ones(count, bool)
    followers = np.argsort(partners, kind="stable")  # pairs by the partner that demand moves to
    source = np.repeat(np.arange(count), np.diff(ends))[followers]
    follower_ends = np.searchsorted(partners[followers], np.arange(count + 1))
    open_partners = np.diff(ends)

    def loss(i):
        return demand[i] * (kept[i] if open_partners[i] else 1.0)

    alone = np.array([loss(i) for i in range(count)])
    order, went, lost = np.zeros(count, int), np.zeros(count), np.zeros(count)
    least, waiting = ([(alone[i], i) for i in range(count)] for _ in range(2))
    heapify(least)
    heapify(waiting)
    near = []  # places by id, of products whose loss was near the least one
    for step in range(1, count + 1):
        while not listed[least[0][1]] or least[0][0] < loss(least[0][1]):
            _, i = heappop(least)
            if listed[i]:
                heappush(least, (loss(i), i))
        limit = least[0][0] * (1 + TIE)
        chosen = None
        while chosen is None:
            while waiting and waiting[0][0] <= limit:
                _, i = heappop(waiting)
                if loss(i) <= limit:
                    heappush(near, (ids[i], i))
                else:
                    heappush(waiting, (loss(i), i))
            _, i = heappop(near)
            if loss(i) <= limit:
                chosen = i
            else:
                heappush(waiting, (loss(i), i))
        i = chosen
        order[i], went[i], lost[i], listed[i] = step, demand[i], loss(i), False
        to, share = partners[ends[i]:ends[i + 1]], weights[ends[i]:ends[i + 1]]
        share = np.where(listed[to], share, 0.0)
        if open_partners[i]:
            demand[to] += (went[i] - lost[i]) * share / share.sum()
        open_partners[source[follower_ends[i]:follower_ends[i + 1]]] -= 1
    return {"delist_order": order, "demand": went, "lost_sales": lost, "lost_alone": alone}


def kept_shares(matrix: DataFrame, sales: DataFrame) -> DataFrame:
    """Per category and SKU of a switching matrix: its sales, and the share of demand lost with it.

    The share is the squared probability that buyers stay with the SKU.
    SKUs to which nobody returned take the others' mean, weighted by sales;
    categories where that holds for all are left out.
    """
    items = matrix.select("cid3", F.explode(F.array("src_item_id", "dst_item_id")).alias("sku_id")).distinct()
    stay = matrix.filter(F.col("src_item_id") == F.col("dst_item_id")).select(
        "cid3", F.col("src_item_id").alias("sku_id"), (F.col("switching_prob") ** 2).alias("own"))
    s = items.join(sales, ["cid3", "sku_id"]).join(stay, ["cid3", "sku_id"], "left")
    mean = s.filter(F.col("own") > 0).groupBy("cid3").agg((F.sum(F.col("own") * F.col("sales")) / F.sum("sales")).alias("mean"))
    return s.join(mean, "cid3").select("cid3", "sku_id", "sales", F.when(F.col("own") > 0, F.col("own")).otherwise(F.col("mean")).alias("kept"))


def delisting_plan(matrix: DataFrame, sales: DataFrame) -> DataFrame:
    """The delisting order of every category of a switching matrix.

    ``matrix`` has ``cid3``, ``src_item_id``, ``dst_item_id`` and
    ``switching_prob``, ``sales`` has ``cid3``, ``sku_id`` and ``sales``.
    One task holds the pairs of one category at a time, 16 bytes for each.
    Per category, ``lost_sales`` add up to ``sales``.
    """
    moves = (matrix.filter((F.col("src_item_id") != F.col("dst_item_id")) & (F.col("switching_prob") > 0))
             .groupBy("cid3", F.col("src_item_id").alias("sku_id"))
             .agg(F.collect_list("dst_item_id").alias("partners"), F.collect_list("switching_prob").alias("weights")))
    rows = kept_shares(matrix, sales).join(moves, ["cid3", "sku_id"], "left").select(
        "cid3", "sku_id", "sales", "kept", F.coalesce("partners", F.array().cast("array<bigint>")).alias("partners"),
        F.coalesce("weights", F.array().cast("array<double>")).alias("weights"))

    def plan(category: pa.Table) -> pa.Table:
        category = category.sort_by("sku_id").combine_chunks()
        ids, partners = category["sku_id"].to_numpy(), category["partners"].combine_chunks()
        ends = np.append(0, np.cumsum(partners.value_lengths().to_numpy()))
        steps = delisting_order(ids, category["sales"].to_numpy(), category["kept"].to_numpy(), ends,
                                np.searchsorted(ids, partners.flatten().to_numpy()), category["weights"].combine_chunks().flatten().to_numpy())
        return pa.table({"cid3": category["cid3"], "sku_id": ids, "delist_order": steps["delist_order"], "sales": category["sales"],
                         "demand": steps["demand"], "lost_sales": steps["lost_sales"], "lost_alone": steps["lost_alone"]})

    return rows.groupBy("cid3").applyInArrow(
        plan, "cid3 string, sku_id bigint, delist_order bigint, sales double, demand double, lost_sales double, lost_alone double")
