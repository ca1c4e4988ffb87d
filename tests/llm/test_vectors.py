"""Near-duplicate embeddings and connected components against brute force."""

import numpy as np

from sftprep.llm import near_vectors
from sftprep.llm.components import connected_components


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 400)]
    edges = chain + star + [(7, 7), (None, 3), (150, 110), (400, 399), (1000, 900), (1000, 901)]
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()
    want = {i: 100 for i in range(101, 161)} | {i: 5 for i in range(200, 401)} | {901: 900, 1000: 900}
    assert len(rows) == len(want) and {r["node"]: r["root"] for r in rows} == want


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 16))
    for i in range(0, 300, 3):
        points[i + 1] = points[i] + rng.normal(size=16) * 0.08
        points[i + 2] = points[i] * 2
    points[400:500] = points[400] + rng.normal(size=(100, 16)) * 0.1
    rows = [(i, p.tolist(), i % 2 if i >= 500 else 0, "x") for i, p in enumerate(points)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, []]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(2000, points[0].tolist(), None, "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, cell string")
    found = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(table).collect()}

    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:600]])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    got = np.array([found[i]["n_links"] for i in range(600)])
    assert (got <= linked.sum(axis=1)).all() and got.sum() >= 0.95 * linked.sum()
    assert all(found[i]["component_id"] == 400 for i in range(400, 500))
    for i in [*range(1000, 1006), 2000]:
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    assert near_vectors.near_duplicate_vectors(table.where("false")).count() == 0


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist(), 1) for i in range(300)]
    rows += [(1000 + i, [1.0, 2.0, 3.0 + i / 100], 1) for i in range(4)] + [(2000, [1.0, 2.0, 3.0], 2)]
    rows += [(3000, [5.0], 1), (3001, [7.0], 1), (3002, [-7.0], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_duplicate_vectors(table).collect()}
    assert [found[1000 + i] for i in range(4)] == [(3, 1000)] * 4
    assert (found[2000], found[3000], found[3001], found[3002]) == ((0, 2000), (1, 3000), (1, 3000), (0, 3002))


def test_few_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.001], 1), (3, [0.0, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = near_vectors.near_duplicate_vectors(table).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in found] == [(2, 1), (2, 1), (2, 1), (0, 3)]
