"""Near-duplicate embeddings by range search on a pruned neighbour graph.

Vectors are dealt to overlapping shards around pivots.  Each shard gets a
graph whose edges are pruned so that they lead in different directions; a
vector's edges from all its shards are united.  From a shard's medoids,
every vector then searches for others in range, and goes on as long as it
finds any.  The recall of a sample of vectors against all rows is measured,
and the shards overlap more if it is too low.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.components import components
from shelfwise.llm.tables import store
from shelfwise.llm.vectors import matrix, unit, usable

log = logging.getLogger(__name__)

SHARD_ROWS = 2000
MOST_PIVOTS = 4096
DEGREE = 20
ALPHA = 1.2
STEPS = 24
AUDITED = 1000
LEAST_RECALL = 0.98


def distances(cosines: np.ndarray) -> np.ndarray:
    """Euclidean distances of unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def pruned_graph(rows: np.ndarray, degree: int = DEGREE, alpha: float = ALPHA) -> list[np.ndarray]:
    """Out-neighbours of each unit vector.

    Candidates are the nearest vectors and as many random ones.  The nearest
    candidate is kept again and again, and takes out those to which it is
    closer than the vector itself is, by the factor ``alpha``.
    """
    n, random = len(rows), np.random.default_rng(0)
    near = min(2 * degree, n - 1)
    out = []
    for start in range(0, n, 256):
        own = rows[start:start + 256]
        cosines = own @ rows.T
        cosines[np.arange(len(own)), np.arange(start, start + len(own))] = -2
        nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near] if near else np.zeros((len(own), 0), int)
        among = np.concatenate([nearest, random.integers(0, n, (len(own), near))], axis=1)
        away = distances(np.take_along_axis(cosines, among, axis=1))
        away[among == np.arange(start, start + len(own))[:, None]] = np.inf
        vectors, line, kept = rows[among], np.arange(len(own)), []
        for _ in range(degree if near else 0):
            best = away.argmin(axis=1)
            kept.append(np.where(np.isfinite(away[line, best]), among[line, best], -1))
            between = distances(np.einsum("qcd,qd->qc", vectors, vectors[line, best]))
            away = np.where(alpha * between <= away, np.inf, away)
            away[line, best] = np.inf
        out += [np.unique(x[x >= 0]) for x in np.array(kept, int).reshape(-1, len(own)).T]
    return out


def entry_points(neighbours: np.ndarray, medoid: int) -> np.ndarray:
    """The medoid, and a vector of each part of the graph that can't be reached from it."""
    reached, entries = np.zeros(len(neighbours), bool), [medoid]
    while True:
        front = np.array(entries[-1:])
        while len(front):
            reached[front] = True
            front = np.unique(neighbours[front])
            front = front[front >= 0]
            front = front[~reached[front]]
        if reached.all():
            return np.array(entries)
        entries.append(int(np.flatnonzero(~reached)[0]))


def in_range(queries: np.ndarray, rows: np.ndarray, neighbours: np.ndarray, entries: np.ndarray, least: float,
             steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``queries`` and ``rows`` of the pairs found with a cosine of ``least`` or more.

    Each query visits the neighbours of the closest vector it knows and
    hasn't visited: for ``steps`` steps, and then as long as that vector is
    in range.
    """
    found = []
    for start in range(0, len(queries), 256):
        own = queries[start:start + 256]
        cosines, waiting = np.full((len(own), len(rows) + 1), -2.0), np.full((len(own), len(rows) + 1), -2.0)
        cosines[:, entries] = waiting[:, entries] = own @ rows[entries].T
        active, step = np.arange(len(own)), 0
        while len(active):
            best = waiting[active].argmax(axis=1)
            top = waiting[active, best]
            going = (top > -2) & ((step < steps) | (top >= least))
            active, best, step = active[going], best[going], step + 1
            waiting[active, best] = -2
            near = neighbours[best]
            near = np.where((near < 0) | (cosines[active[:, None], near] > -2), len(rows), near)
            line, column = np.nonzero(near < len(rows))
            at = near[line, column]
            value = np.einsum("nd,nd->n", own[active[line]], rows[at])
            cosines[active[line], at] = waiting[active[line], at] = np.maximum(value, -1.5)
        one, other = np.nonzero(cosines[:, :-1] >= least)
        found.append((one + start, other))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 2


def smallest_reached(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of ``size`` positions the smallest one that the links reach."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[one], root[other])
        new = root.copy()
        np.minimum.at(new, one, low)
        np.minimum.at(new, other, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def pivots(vectors: DataFrame) -> dict[tuple, np.ndarray]:
    """Unit vectors that shards form around, by label and dimension.

    About one for ``SHARD_ROWS`` vectors and ``MOST_PIVOTS`` in all, drawn by
    hash; of those close to each other one stays, so that a dense group isn't
    torn apart.
    """
    sizes = {(r["label"], r["dim"]): r["count"] for r in vectors.groupBy("label", "dim").count().collect()}
    rate = min(1 / SHARD_ROWS, MOST_PIVOTS / max(1, sum(sizes.values())))
    drawn = vectors.where(F.xxhash64("vector") / 2.0**64 + 0.5 < rate).select("label", "dim", "vector").orderBy("vector").collect()
    chosen: dict[tuple, list] = {k: [] for k in sizes}
    for r in drawn:
        one = unit(np.frombuffer(r["vector"], "f8")[None])[0]
        if all(one @ p < 0.8 for p in chosen[r["label"], r["dim"]]):
            chosen[r["label"], r["dim"]].append(one)
    return {k: np.array(v).reshape(-1, k[1]) for k, v in chosen.items()}


def sharded(vectors: DataFrame, around: dict[tuple, np.ndarray], overlap: int) -> DataFrame:
    """``vectors`` once for each of their shards, those of the ``overlap`` nearest pivots.

    ``shards`` lists all of them.  A shard with more than twice
    ``SHARD_ROWS`` vectors has several blocks.
    """
    def assign(batches):
        for batch in batches:
            labels, dims = batch.column("label").to_pylist(), batch.column("dim").to_pylist()
            shards = []
            for key, packed in zip(zip(labels, dims), batch.column("vector").to_pylist()):
                near = around[key] @ unit(np.frombuffer(packed, "f8")[None])[0]
                shards.append(np.sort(np.argsort(-near, kind="stable")[:overlap]).tolist() or [0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.list_(pa.int32()))], names=[*batch.schema.names, "shards"])

    schema = StructType([*vectors.schema, *StructType.fromDDL("shards array<int>")])
    dealt = store(vectors.mapInArrow(assign, schema).withColumn("shard", F.explode("shards")), "shards")
    sizes = dealt.groupBy("label", "dim", "shard").agg(F.ceil(F.count("*") / (2 * SHARD_ROWS)).cast("int").alias("blocks"))
    return (dealt.join(store(sizes, "shard-sizes"), ["label", "dim", "shard"])
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")))


def build(shards: DataFrame, degree: int = DEGREE) -> DataFrame:
    """``id`` and its ``neighbours`` over the graphs of all its shards."""
    def graph(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        out = pruned_graph(unit(matrix(group.column("vector"))), degree)
        return pa.table({"id": ids, "neighbours": pa.array([ids[x] for x in out], pa.list_(pa.int64()))})

    return (shards.groupBy("label", "dim", "shard", "block").applyInArrow(graph, "id bigint, neighbours array<bigint>")
            .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))


def adjacency(ids: np.ndarray, lists: list[list[int]], most: int = 4 * DEGREE) -> np.ndarray:
    """Neighbours by position, a row for each vector, filled up with -1; edges lead both ways as far as a row has room."""
    order = np.argsort(ids)
    one = np.repeat(np.arange(len(ids)), [len(x) for x in lists])
    wanted = np.concatenate([np.asarray(x, "i8") for x in lists]) if lists else np.empty(0, "i8")
    other = order[np.minimum(np.searchsorted(ids, wanted, sorter=order), len(ids) - 1)]
    one, other = one[ids[other] == wanted], other[ids[other] == wanted]
    source, target = np.r_[one, other], np.r_[other, one]
    by_source = np.argsort(source, kind="stable")  # a vector's own edges come before those towards it
    source, target = source[by_source], target[by_source]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    table = np.full((len(ids), min(most, int(place.max(initial=0)) + 1)), -1)
    table[source[place < most], place[place < most]] = target[place < most]
    return table


def search(shards: DataFrame, graph: DataFrame, least: float) -> DataFrame:
    """``id``, ``links`` and ``root`` for vectors with others in range, by shard.

    Each block of a shard is searched by each of its blocks.  A pair that
    shares several shards counts in the first of them.  ``root`` is the
    smallest id that the links found there reach.
    """
    linked = shards.join(graph, "id").withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    queries = (shards.withColumn("query_block", F.col("block")).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("neighbours", F.lit(None).cast("array<bigint>")))

    def find(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        is_node = pc.is_valid(group.column("neighbours"))
        nodes = group.filter(is_node)
        shard = group.column("shard")[0].as_py()
        (node_ids, node_rows, node_shards), (ids, rows, own_shards) = (
            (part.column("id").to_numpy(), unit(matrix(part.column("vector"))), np.array(part.column("shards").to_pylist()))
            if part.num_rows else (np.empty(0, "i8"), np.empty((0, 1)), np.empty((0, 1), int))
            for part in (nodes, group.filter(pc.invert(is_node))))
        if not len(node_ids) or not len(ids):
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        copies = nodes.column("copies").to_numpy()
        neighbours = adjacency(node_ids, nodes.column("neighbours").to_pylist())
        entries = entry_points(neighbours, int((node_rows @ node_rows.mean(axis=0)).argmax()))
        one, other = in_range(rows, node_rows, neighbours, entries, least)
        if np.array_equal(ids, node_ids):  # a block searched by itself: what one of a pair has found counts for both
            found = np.zeros((len(ids), len(ids)), bool)
            found[one, other] = found[other, one] = True
            one, other = np.nonzero(found)
        one, other = one[ids[one] != node_ids[other]], other[ids[one] != node_ids[other]]
        earlier = (own_shards[one][:, :, None] == node_shards[other][:, None, :]) & (own_shards[one] < shard)[:, :, None]
        here = ~earlier.any(axis=(1, 2))
        every = np.unique(np.r_[ids[one], node_ids[other]])
        at, to = np.searchsorted(every, ids[one]), np.searchsorted(every, node_ids[other])
        links = np.bincount(at[here], copies[other[here]], len(every)).astype("i8")
        return pa.table({"id": every, "links": links, "root": every[smallest_reached(len(every), at, to)]})

    columns = ["label", "dim", "shard", "block", "query_block", "id", "vector", "copies", "shards", "neighbours"]
    return (linked.select(columns).unionByName(queries.select(columns))
            .groupBy("label", "dim", "shard", "block", "query_block").applyInArrow(find, "id bigint, links bigint, root bigint"))


def recall(vectors: DataFrame, found: DataFrame, least: float, audited: int = AUDITED) -> float:
    """Share of the links of ``audited`` vectors, compared with all rows, that ``found`` has; 1 if they have none."""
    sample = vectors.orderBy(F.xxhash64("id", F.lit("audit")), "id").limit(audited).collect()
    asked: dict[tuple, list] = {}
    for r in sample:
        asked.setdefault((r["label"], r["dim"]), []).append((r["id"], unit(np.frombuffer(r["vector"], "f8")[None])[0]))

    def count(batches):
        for batch in batches:
            keys = [*zip(batch.column("label").to_pylist(), batch.column("dim").to_pylist())]
            for key in asked.keys() & set(keys):
                part = batch.filter(pa.array([k == key for k in keys]))
                ids, queries = zip(*asked[key])
                hits = unit(matrix(part.column("vector"))) @ np.array(queries).T >= least
                hits &= part.column("id").to_numpy()[:, None] != np.array(ids)
                yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()),
                                                  "there": pa.array(part.column("copies").to_numpy() @ hits.astype("i8"), pa.int64())})

    there = vectors.mapInArrow(count, "id bigint, there bigint").groupBy("id").agg(F.sum("there").alias("there")).where("there > 0")
    row = there.join(found, "id", "left").agg(F.avg(F.least(F.lit(1.0), F.coalesce("links", F.lit(0)) / F.col("there"))).alias("recall")).first()
    return 1.0 if row["recall"] is None else row["recall"]


def near_duplicates(embeddings: DataFrame, least: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding",
                    label: str = "label", least_recall: float = LEAST_RECALL) -> DataFrame:
    """One row per row of ``embeddings``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their labels are equal and not null and their cosine is
    at least ``least``.  ``n_links`` is the number of other vectors linked
    directly, ``component_id`` the smallest id that links reach and ``kept``
    tells whether that is the row's own.  Vectors that are null, empty, zero
    or hold null or non-finite components, and vectors of different lengths,
    don't link.  Equal vectors are searched once and counted as often as
    they occur under different ids.  Repeated rows count once and are all
    returned.  An id with several vectors is linked by each of them, and has
    the links of the one with most.
    """
    members = store(usable(embeddings.where(F.col(label).isNotNull()), vec_id, embedding, label).withColumnRenamed(label, "label").distinct(), "vectors")
    distinct = store(members.groupBy("label", "dim", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct")
    around, overlap = pivots(distinct), 2
    while True:
        shards = store(sharded(distinct, around, overlap), "dealt")
        parts = store(search(shards, store(build(shards), "graph"), least), "found")
        found = store(parts.groupBy("id").agg(F.sum("links").alias("links")), "links")
        share = recall(distinct, found, least)
        log.info("recall %.4f with %d shards for each vector", share, overlap)
        if share >= least_recall or overlap >= max(map(len, around.values()), default=0):
            break
        overlap *= 2
    roots = components(parts.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = store(distinct.join(found, "id", "left").join(roots, "id", "left").select(
        "label", "dim", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id")), "named")
    linked = members.join(named, ["label", "dim", "vector"]).groupBy(F.col("vec_id").alias("_id")).agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    own = F.col(vec_id).cast("bigint")
    return (embeddings.select(own.alias("vec_id")).join(store(linked, "linked"), F.col("vec_id") == F.col("_id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
