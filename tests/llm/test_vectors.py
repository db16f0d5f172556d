"""Near-duplicate and nearest embeddings against brute force."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import vector_dedup, vector_search

ODD = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]


def vectors(spark, seed=5):
    """Random vectors with copies, near copies and rows that can't be compared."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(300, 8))
    every = np.concatenate([base, base[:40], base[:60] + rng.normal(scale=0.05, size=(60, 8)), base[0] + rng.normal(scale=0.03, size=(80, 8))])
    rows = [(i, v.tolist(), None if i % 11 == 10 else i % 2) for i, v in enumerate(every)]
    rows += [(1000 + i, v, 0) for i, v in enumerate(ODD)]
    return every, rows, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")


def test_links_and_groups(spark):
    every, rows, table = vectors(spark)
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicates(table, 0.93).collect()}
    assert len(got) == len(rows)
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    label = np.array([-1 if r[2] is None else r[2] for r in rows[:len(every)]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(near, False)
    roots = vector_dedup.smallest_reached(len(every), *np.nonzero(near))
    found = np.array([got[i]["n_links"] for i in range(len(every))])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.98 * near.sum()
    assert np.mean([got[i]["component_id"] == roots[i] for i in range(len(every))]) > 0.99
    assert all((got[1000 + i]["n_links"], got[1000 + i]["component_id"], got[1000 + i]["kept"]) == (0, 1000 + i, True) for i in range(len(ODD)))
    assert vector_dedup.near_duplicates(table.limit(0)).collect() == []


def test_nearest_with_ties(spark):
    every, _, table = vectors(spark)
    got = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, len(every), 20))
    for query, found in got.items():
        score = vector_search.exact(every, every[query])
        order = [i for i in np.lexsort((np.arange(len(every)), -score)) if i != query][:5]
        assert sorted(found) == [(rank, i, score[i]) for rank, i in enumerate(order, 1)]
    assert vector_search.nearest(table.limit(0), F.lit(True)).collect() == []
    few = vector_search.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0, k=5).collect()
    assert len(few) == 2


def test_repeated_rows_count_once(spark):
    every, rows, table = vectors(spark)
    once = {r["vec_id"]: r for r in vector_dedup.near_duplicates(table, 0.93).collect()}
    twice = vector_dedup.near_duplicates(table.unionByName(table.where("vec_id % 3 = 0")), 0.93).collect()
    assert len(twice) == len(rows) + sum(r[0] % 3 == 0 for r in rows)
    assert all(r == once[r["vec_id"]] for r in twice)
    asked = F.col("vec_id") % 20 == 0
    found = lambda t: sorted(map(tuple, vector_search.nearest(t, asked, k=5).collect()))
    assert found(table.unionByName(table).unionByName(table)) == found(table)


def test_codes_spare_most_comparisons():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 64))
    rows = centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 64))
    ids, queries = np.arange(4000), rows[::50]
    found, compared = vector_search.nearest_of_block(ids, rows, *vector_search.encode(rows), ids[::50], queries, 5)
    right = {(q, i) for q in ids[::50] for i in [i for i in np.argsort(-vector_search.exact(rows, rows[q])) if i != q][:5]}
    assert len(right & {(q, i) for q, i, _ in found}) >= 0.98 * len(right)
    assert compared < 0.25 * len(queries) * len(rows)
