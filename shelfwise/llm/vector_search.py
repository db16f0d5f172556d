"""Nearest neighbours by one-bit codes of randomly rotated vectors.

A vector's code has the sign of each component after a random rotation, and
one number that corrects the estimate.  From codes the cosine with a query
is estimated together with a bound on the error.  The candidates with the
best estimates are compared exactly first, and then only those that may be
nearer by that bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import store
from shelfwise.llm.vectors import matrix, unit, usable

BLOCK_BYTES = 16 << 20
QUERY_BLOCK_BYTES = 1 << 20
#: Wider bounds find more of the nearest and compare more exactly; at 64 dimensions this finds 99 % by comparing a fifth.
ERROR_WIDTH = 2.0
#: Exact comparisons that set the mark, for each neighbour wanted.
FIRST_COMPARED = 10


def rotation(dim: int) -> np.ndarray:
    """A random orthogonal matrix, always the same for a dimension."""
    q, r = np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of rotated unit vectors, and each code's cosine with its own vector."""
    turned = unit(rows) @ rotation(rows.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(rows.shape[1])


def bounds(bits: np.ndarray, own: np.ndarray, queries: np.ndarray, width: float = ERROR_WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of each query (rows) with each code (columns), and each code's error bound.

    The bound holds but for a chance that falls like exp(-width^2 / 2).
    """
    dim = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=dim).astype("f4") * 2 - 1
    turned = (unit(queries) @ rotation(dim)).astype("f4")
    estimate = turned @ signs.T / np.sqrt(dim) / own
    return estimate, width * np.sqrt(np.maximum(0, 1 - own**2)) / own / np.sqrt(max(1, dim - 1)) + 1e-5


def exact(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosines in double precision; equal rows get equal values wherever they stand."""
    return (rows * query).sum(axis=1) / (np.sqrt((rows * rows).sum(axis=1)) * np.sqrt((query * query).sum()))


def nearest_of_block(ids: np.ndarray, vectors: np.ndarray, bits: np.ndarray, own: np.ndarray, query_ids: np.ndarray,
                     queries: np.ndarray, k: int) -> tuple[list[tuple], int]:
    """``(query id, id, cosine)`` of each query's ``k`` nearest in a block, and the number of exact comparisons."""
    found, compared = [], 0
    for start in range(0, len(query_ids), 64):
        estimates, error = bounds(bits, own, queries[start:start + 64])
        for query_id, query, estimate in zip(query_ids[start:], queries[start:], estimates):
            other = ids != query_id
            first = np.argsort(np.where(other, -estimate, np.inf), kind="stable")[:FIRST_COMPARED * k]
            first = first[other[first]]
            mark = np.sort(exact(vectors[first], query))[-k] if len(first) >= k else -np.inf
            may_be = (estimate + error >= mark) & other
            may_be[first] = True
            chosen = np.flatnonzero(may_be)
            score = exact(vectors[chosen], query)
            compared += len(chosen)
            found += [(query_id, ids[chosen[i]], score[i]) for i in np.lexsort((ids[chosen], -score))[:k]]
    return found, compared


def nearest(embeddings: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``is_query`` selects.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine of the original vectors; equal scores rank by smaller id.  All
    other vectors are candidates; a query with fewer than ``k`` gets all.
    Vectors that are null, empty, zero or hold null or non-finite components
    take no part, nor do candidates of another length than the query's.
    Each id takes part once, however often it stands in the table; of
    different vectors under one id, the first by its bytes does.  Queries and candidates meet in blocks of bounded size.
    """
    def with_codes(batches):
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                bits, own = encode(matrix(part.column("vector")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(own)],
                                                 names=[*part.schema.names, "bits", "own"])

    rows = usable(embeddings.withColumn("_asked", F.coalesce(is_query, F.lit(False))), vec_id, embedding, "_asked")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("vector", "_asked", "dim")).alias("r")).select("vec_id", "r._asked", "r.dim", "r.vector")
    coded = store(rows.mapInArrow(with_codes, "vec_id bigint, _asked boolean, dim int, vector binary, bits binary, own double"), "codes")
    counts = coded.groupBy("dim").agg(F.count("*").alias("n"), F.count_if("_asked").alias("asked"))
    width = F.col("dim") * 8
    blocks = counts.select("dim", F.ceil(F.col("n") * width / BLOCK_BYTES).cast("int").alias("blocks"),
                           F.greatest(F.lit(1), F.ceil(F.col("asked") * width / QUERY_BLOCK_BYTES)).cast("int").alias("query_blocks"))
    dealt = coded.join(store(blocks, "blocks"), "dim")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own_block = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    columns = ["dim", "block", "query_block", "_asked", "vec_id", "vector", "bits", "own"]
    candidates = dealt.withColumn("_asked", F.lit(False)).withColumn("block", own_block("blocks")).withColumn("query_block", every("query_blocks"))
    queries = dealt.where("_asked").withColumn("query_block", own_block("query_blocks")).withColumn("block", every("blocks"))

    def compare(group: pa.Table) -> pa.Table:
        asked = group.column("_asked").to_numpy()
        found: list[tuple] = []
        if asked.any() and not asked.all():
            query_part, part = group.filter(pa.array(asked)), group.filter(pa.array(~asked))
            query_ids, query_rows = query_part.column("vec_id").to_numpy(), matrix(query_part.column("vector"))
            ids, vectors, own = part.column("vec_id").to_numpy(), matrix(part.column("vector")), part.column("own").to_numpy()
            bits = np.stack([np.frombuffer(b, "u1") for b in part.column("bits").to_pylist()])
            found, _ = nearest_of_block(ids, vectors, bits, own, query_ids, query_rows, k)
        query_id, vec, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.float64())})

    best = (candidates.select(columns).unionByName(queries.select(columns)).groupBy("dim", "block", "query_block")
            .applyInArrow(compare, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
