"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has a codebook of its own, so that two codebooks of k
entries span k * k cells.  Every vector lies in one cell and visits the cells
nearest to it, in the order of the summed distances of its two halves, until
the target recall is reached; vectors met there are compared exactly.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sftprep.llm.components import connected_components, local_roots
from sftprep.llm.storage import stored
from sftprep.llm.words import in_sample, wide_hash

SIMILARITY = 0.93
RECALL = 0.995
# Codebooks are fitted on about this many vectors, and on more where a large table needs many centres, up to the
# second number; every vector is indexed.
SAMPLE_ROWS = 20_000
LARGEST_SAMPLE = 200_000
# Sampled vectors for each centre of a codebook.
ROWS_PER_CENTRE = 20
# Cells are made as many as give each about this many vectors.
VECTORS_PER_CELL = 64
# Cells with more vectors are compared in blocks of this size.
BLOCK_ROWS = 1000
VECTOR = ["_vector_a", "_vector_b"]


class Codebooks(NamedTuple):
    """Centres for the first and second halves of unit vectors, and how many cells a vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1, in double precision."""
    vectors = np.asarray(vectors, np.float64)
    largest = np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    vectors = vectors / np.where(largest > 0, largest, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the points' own squared lengths."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def fit_centres(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """k-means; a centre that loses all its points stays where it is."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        blocks = np.array_split(points, len(points) // 5000 + 1)
        nearest = np.concatenate([distances(block, centres).argmin(axis=1) for block in blocks])
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def centres_wanted(total: int) -> int:
    """Centres of each codebook that give cells the intended size."""
    return max(2, math.ceil(math.sqrt(total / VECTORS_PER_CELL)))


def fit_codebooks(sample: np.ndarray, total: int, similarity: float, recall: float, seed: int = 42) -> Codebooks:
    """Fit both codebooks, and find how many cells must be visited.

    For that, sample vectors get partners at exactly the threshold similarity
    in random directions, the hardest ones to meet; enough cells are visited
    to reach the partner's cell for a share ``recall`` of them.
    """
    rng = np.random.default_rng(seed)
    sample = unit(sample)
    half = sample.shape[1] // 2
    k = min(centres_wanted(total), max(1, len(sample) // ROWS_PER_CENTRE))
    first, second = fit_centres(sample[:, :half], k, rng), fit_centres(sample[:, half:], k, rng)

    tried = sample[rng.choice(len(sample), 1000)]
    aside = rng.normal(size=tried.shape)
    aside = unit(aside - (aside * tried).sum(axis=1, keepdims=True) * tried)
    partners = similarity * tried + math.sqrt(1 - similarity**2) * aside
    near_a, near_b = distances(tried[:, :half], first), distances(tried[:, half:], second)
    row = np.arange(len(tried))
    reach = near_a[row, distances(partners[:, :half], first).argmin(axis=1)]
    reach = reach + near_b[row, distances(partners[:, half:], second).argmin(axis=1)]
    near_b.sort(axis=1)
    before = [np.searchsorted(b, r - a).sum() for a, b, r in zip(near_a, near_b, reach)]
    return Codebooks(first, second, min(k * k, int(np.quantile(before, recall)) + 1))


def nearest_cells(vectors: np.ndarray, books: Codebooks) -> np.ndarray:
    """The cells each vector visits, its own first.

    The n-th nearest cell in a grid of sorted distances has at most n cells
    that are nearer in both halves, so only such cells need a look.
    """
    vectors = unit(vectors)
    half, k = vectors.shape[1] // 2, len(books.first)
    near_a, near_b = distances(vectors[:, :half], books.first), distances(vectors[:, half:], books.second)
    order_a, order_b = near_a.argsort(axis=1), near_b.argsort(axis=1)
    near_a, near_b = np.take_along_axis(near_a, order_a, 1), np.take_along_axis(near_b, order_b, 1)
    steps = [(i, j) for i in range(k) for j in range(min(k, books.visits // (i + 1)))]
    i, j = np.array(steps).T
    chosen = (near_a[:, i] + near_b[:, j]).argsort(axis=1, kind="stable")[:, : books.visits]
    return np.take_along_axis(order_a, i[chosen], 1) * k + np.take_along_axis(order_b, j[chosen], 1)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long Arrow lists as rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def cells_of(vector: Column, books: dict[int, Codebooks]) -> Column:
    """The cells that each vector visits, as an array column, by the codebooks for its length."""

    @F.arrow_udf("array<int>")
    def visited(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            lengths = np.asarray(vectors.value_lengths())
            order, parts = np.argsort(lengths, kind="stable"), [pa.array([], pa.list_(pa.int32()))]
            for length in np.unique(lengths):
                rows = order[lengths[order] == length]
                for some in np.array_split(rows, len(rows) // 1000 + 1):
                    cells = nearest_cells(matrix(vectors.take(pa.array(some))), books[length]).astype(np.int32)
                    ends = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
                    parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(cells.ravel())))
            yield pa.concat_arrays(parts).take(pa.array(np.argsort(order)))

    return visited(vector)


def fit_index(good: DataFrame, similarity: float, recall: float, sample_rows: int) -> dict[int, Codebooks]:
    """Codebooks for each length of vector, which share the sample evenly."""
    lengths = {r["length"]: r["count"] for r in good.groupBy(F.size("vector").alias("length")).count().collect()}
    books = {}
    for length, total in lengths.items():
        rows = min(LARGEST_SAMPLE, max(sample_rows, ROWS_PER_CENTRE * centres_wanted(total))) // len(lengths)
        # One centre for all, should the sample have no vector of this length.
        books[length] = Codebooks(np.zeros((1, length // 2)), np.zeros((1, length - length // 2)), 1)
        same = good.where((F.size("vector") == length) & in_sample(F.col("vec_id"), rows, total))
        sample = same.select("vec_id", "vector").toArrow().sort_by("vec_id")
        if len(sample):
            books[length] = fit_codebooks(matrix(sample["vector"].combine_chunks()), total, similarity, recall)
    return books


def compare_cell(similarity: float):
    """Function that compares the visitors of a cell with the vectors that lie in it.

    A pair whose vectors visit each other's cells is met twice; each of the
    two meetings then counts for the visitor alone.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lies = table["lies"].to_numpy(zero_copy_only=False)
        guests, hosts = table.filter(pa.array(~lies)), table.filter(pa.array(lies))
        empty = pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        if not len(guests) or not len(hosts):
            return empty
        guest, host = guests["node"].to_numpy(), hosts["node"].to_numpy()
        left, right = (unit(matrix(t["vector"].combine_chunks())) for t in (guests, hosts))
        linked = (left @ right.T >= similarity) & (guest[:, None] != host)
        if not linked.any():
            return empty
        home = guests["cell_of"].to_numpy()
        returned = np.zeros_like(linked)
        for cells in matrix(hosts["cells"].combine_chunks()).T:
            returned |= home[:, None] == cells
        once = linked & ~returned
        links = np.concatenate([linked @ hosts["copies"].to_numpy(), guests["copies"].to_numpy() @ once])
        roots = np.concatenate(local_roots(linked, guest, host))
        found = np.concatenate([linked.any(axis=1), linked.any(axis=0)])
        return pa.table({"node": np.concatenate([guest, host])[found], "links": links[found], "root": roots[found]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", similarity: float = SIMILARITY, recall: float = RECALL,
                           sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their labels are equal and not null and their
    cosine, in double precision, is at least ``similarity``.  ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id
    reachable by links, and ``kept`` marks the vector with that id.

    A vector that is null, zero or holds a null or non-finite component, and a
    row without id or label link with nothing.  Vectors link only with those
    of their own length.  Rows that repeat an id are one vector.  Other columns
    are ignored.

    The index is fitted on about ``sample_rows`` vectors chosen by a hash of their
    ids, and holds every vector.  A cell with very many vectors is compared
    block by block, without a cap.
    """
    item = F.col(vector_col).cast("array<double>")
    finite = F.forall(item, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & finite & F.exists(item, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), item.alias("vector"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    )
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")]

    good = rows.where("usable")
    books = fit_index(good, similarity, recall, sample_rows)
    if not books:
        return rows.select("vec_id", *alone)

    copies = good.groupBy("label", *[h.alias(n) for h, n in zip(wide_hash(F.col("vector")), VECTOR)]).agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")
    )
    coded = copies.withColumns({"length": F.size("vector"), "cells": cells_of(F.col("vector"), books)})
    indexed = stored(coded, "vector_index")

    cell = ["label", "length", "cell"]
    own = F.get("cells", F.lit(0))
    visits = indexed.select("label", "length", F.explode("cells").alias("cell"), (F.col("cell") == own).alias("lies"))
    parts = [F.ceil(n / BLOCK_ROWS).cast("int").alias(a) for n, a in
             ((F.count(F.lit(1)), "guest_parts"), (F.count_if("lies"), "host_parts"))]
    sizes = stored(visits.groupBy(*cell).agg(*parts).where(F.col("host_parts") > 0), "cell_sizes")

    part = F.xxhash64("node")
    guests = indexed.withColumns({"cell": F.explode("cells"), "lies": F.lit(False)}).join(sizes, cell).withColumns({
        "guest": F.pmod(part, "guest_parts").cast("int"),
        "host": F.explode(F.sequence(F.lit(0), F.col("host_parts") - 1)),
    })
    hosts = indexed.withColumns({"cell": own, "lies": F.lit(True)}).join(sizes, cell).withColumns({
        "guest": F.explode(F.sequence(F.lit(0), F.col("guest_parts") - 1)),
        "host": F.pmod(part, "host_parts").cast("int"),
    })
    met = guests.unionByName(hosts).select(
        *cell, "guest", "host", "lies", "node", "copies", own.alias("cell_of"), "vector",
        F.when(F.col("lies"), F.col("cells")).alias("cells"),
    )
    found = stored(
        met.groupBy(*cell, "guest", "host").applyInArrow(compare_cell(similarity), "node bigint, links bigint, root bigint"),
        "vector_links",
    )

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = (
        indexed.select("label", *VECTOR, "node", "copies").join(links, "node", "left")
        .join(connected_components(found, "node", "root"), "node", "left")
        .select("label", *VECTOR, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("root", "node").alias("component_id"))
    )
    hashed = good.withColumns(dict(zip(VECTOR, wide_hash(F.col("vector")))))
    seen = hashed.join(stored(result, "vector_groups"), ["label", *VECTOR]).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")
    )
    return seen.union(rows.where(~F.col("usable")).select("vec_id", *alone))
