"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from shelfwise.llm import whitening


@pytest.mark.parametrize("size, wanted", [(300, 6), (64, 32), (5, 32), (1, 1)])
def test_eigenpairs_of_a_matrix_known_by_products(size, wanted):
    rng = np.random.default_rng(size)
    basis = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = np.sort(rng.uniform(0, 100, size))[::-1]
    values[2:4] = values[2:3]  # two equal ones
    matrix, products = (basis * values) @ basis.T, []
    found, vectors = whitening.largest_eigenpairs(lambda b: products.append(b.shape[1]) or matrix @ b, size, wanted)
    wanted = min(wanted, size)
    assert np.allclose(found, values[:wanted], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11
    assert np.abs(vectors.T @ vectors - np.eye(wanted)).max() < 1e-12
    assert len(products) < 200


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, component string").repartition(3)


def test_coordinates_match_a_dense_version(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(400, 12)) * rng.uniform(5, 90, 12)).astype(int) + 1_000_000
    x[50:80] = x[50]
    rows = [(i, v.tolist(), "") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [], ""), (902, [None] * 12, ""), (903, [1] * 11, "")]
    got = whitening.whiten(table(spark, rows + odd), components=5).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 400 * 5 and set(got["n"]) == {400}
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    expected, found = centred @ axes / np.sqrt(values), got["whitened"].to_numpy().reshape(400, 5)
    signs = np.sign((expected * found).sum(axis=0))
    assert np.abs(found * signs - expected).max() < 1e-9
    exact = ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in got["deviation"][::1]] == np.repeat(exact, 5).tolist()
    assert np.allclose(got["explained"].to_numpy()[:5], values / centred.var(axis=0).sum(), rtol=1e-10)
    assert got["identity_error"].max() < 1e-10


def test_tables_without_variance(spark):
    assert whitening.whiten(table(spark, []).limit(0)).collect() == []
    assert whitening.whiten(table(spark, [(1, [3, 4], ""), (2, [3, 4], "")])).collect() == []
    flat = whitening.whiten(table(spark, [(1, [3, 4], ""), (1, [3, 4], ""), (2, [2 ** 40, 4], "")])).collect()
    assert [(r["vec_id"], r["component"]) for r in sorted(flat)] == [(1, 1), (1, 1), (2, 1)]
    assert int(flat[0]["deviation"]) > 2 ** 63 or int(flat[1]["deviation"]) > 2 ** 63 or int(flat[2]["deviation"]) > 2 ** 63
