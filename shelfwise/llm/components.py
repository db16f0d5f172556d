"""Connected components of links between ids, for groups of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import store


def spanning_links(members: np.ndarray, linked) -> list[tuple[int, int]]:
    """Links that connect the same members as all pairs for which ``linked`` holds.

    ``linked(one, others)`` tells which of ``others`` link with ``one``.
    Each member is compared only with those not reached yet, so a group of
    near copies costs little more than its size and gives one link for each
    member but the first.
    """
    links, rest = [], np.arange(len(members))
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            near = linked(at, rest)
            if near.any():
                links += [(int(members[at]), int(members[i])) for i in rest[near]]
                waiting += rest[near].tolist()
                rest = rest[~near]
    return links


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, for each id in ``links`` (``a``, ``b``).

    Each round hooks every id to its smallest neighbour, follows the hooks
    to their ends and renames the links' ends, until no link joins two
    different groups.  Only smallest values are computed by id, and joins
    read stored tables, so Spark splits the links of an id that has many.
    Null ends and links of an id with itself are ignored.
    """
    links = store(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                  "links")
    found = None
    while not links.isEmpty():
        hooks = store(links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("root")), "hooks")
        while True:
            above = hooks.select(F.col("id").alias("root"), F.col("root").alias("higher"))
            lifted = store(hooks.join(above, "root", "left")
                           .select("id", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved")),
                           "hooks")
            hooks = lifted.select("id", "root")
            if lifted.where("moved").isEmpty():
                break
        if found is None:
            found = hooks.unionByName(links.select(F.col("a").alias("id")).distinct()
                                      .join(hooks, "id", "left_anti").select("id", F.col("id").alias("root")))
        else:
            higher = hooks.select(F.col("id").alias("root"), F.col("root").alias("higher"))
            found = found.join(higher, "root", "left").select("id", F.coalesce("higher", "root").alias("root"))
        found = store(found, "components")
        for end in ("a", "b"):
            renamed = hooks.select(F.col("id").alias(end), "root")
            links = links.join(renamed, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        links = store(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                      "links")
    return found if found is not None else links.select(F.col("a").alias("id"), F.col("b").alias("root"))
