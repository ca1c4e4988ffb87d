"""Whitened embeddings against numpy and exact integers."""

import math

import numpy as np

from sftprep.llm.whitening import whiten_vectors

SCHEMA = "vec_id bigint, embedding array<double>, length int, component string"


def table(spark, vectors):
    """Vectors numbered from 0, with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, 3, "x") for i, v in enumerate(vectors)], SCHEMA)


def test_whitened_values(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 1000
    vectors = mixed.tolist() + [mixed[0].tolist()] * 3
    bad = [None, [], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows = whiten_vectors(table(spark, vectors + bad).repartition(5), components=4).collect()
    n = len(vectors)
    assert len(rows) == 4 * n and {r["n"] for r in rows} == {n}

    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    sums = [sum(column) for column in zip(*x)]
    centred = np.array([[n * a - s for a, s in zip(v, sums)] for v in x], object)
    for r in rows:
        assert int(r["deviation"]) == sum(c * c for c in centred[r["vec_id"]])

    exact = (centred / n).astype(float)
    spread = exact.T @ exact / n
    values = np.linalg.eigvalsh(spread)[::-1]
    found = np.zeros((n, 4))
    for r in rows:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert math.isclose(r["explained"], values[r["component"] - 1] / np.trace(spread), rel_tol=1e-9)
    assert np.allclose(found.T @ found / n, np.eye(4), atol=1e-9)
    # Each component times its deviation is a projection on an eigenvector.
    axes = exact.T @ found / n / np.sqrt(values[:4])
    assert np.allclose(spread @ axes, axes * values[:4], rtol=1e-6, atol=1e-6 * values[0])
    assert np.allclose(np.linalg.norm(axes, axis=0), 1)
    assert rows[0]["identity_error"] < 1e-9


def test_lengths_apart_and_large_entries(spark):
    vectors = [[1.0, 2.0], [3.0, -1.0], [0.5, 0.5]] + [[1e7 * i, 5.0, 1e9 - i, 2.0] for i in range(5)] + [[7.0]]
    rows = whiten_vectors(table(spark, vectors)).collect()
    by_vector = {i: [r for r in rows if r["vec_id"] == i] for i in range(len(vectors))}
    assert [len(by_vector[i]) for i in range(9)] == [2] * 3 + [4] * 5 + [1]
    assert [by_vector[i][0]["n"] for i in (0, 3, 8)] == [3, 5, 1]
    first = [64 * 10**7 * i for i in range(5)]
    third = [64 * (10**9 - i) for i in range(5)]
    want = [(5 * a - sum(first)) ** 2 + (5 * b - sum(third)) ** 2 for a, b in zip(first, third)]
    assert [int(by_vector[3 + i][0]["deviation"]) for i in range(5)] == want
    # Only one direction varies among the long vectors, and none for a vector alone.
    assert [r["whitened"] is None for r in sorted(by_vector[3], key=lambda r: r["component"])] == [False, True, True, True]
    assert (by_vector[8][0]["whitened"], by_vector[8][0]["explained"]) == (None, 0.0)


def test_no_vectors(spark):
    assert whiten_vectors(table(spark, [None, []])).collect() == []
