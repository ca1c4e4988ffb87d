"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance comes from variances alone.  As ``var(a + b)`` is
``var(a) + var(b) + 2 cov(a, b)``, it is enough to sum squares for every
dimension and for every sum of two dimensions.  Entries are first rounded down
to a grid, which makes all those sums exact integers; the order in which tasks
deliver them does not matter.
"""

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sftprep.llm.storage import stored

# Entries are rounded down to multiples of 1 / GRID.
GRID = 64
COMPONENTS = 32
# Larger entries count as this one; steps of the grid are no longer told apart there anyway.
LARGEST = 1 << 52
# Squares of steps up to this size, summed over a block, fit 64 bits; larger ones are summed as Python integers.
SMALL_STEP = 1 << 20
# Numbers handled at once in a block of vectors.
BLOCK = 1 << 19


class Whitening(NamedTuple):
    """How vectors of one length are whitened."""

    n: int
    # The whole step nearest to the mean of each dimension, and what n times the mean exceeds n times that step by.
    centre: np.ndarray
    rest: np.ndarray
    # Eigenvectors over the square roots of their eigenvalues, one to a column.
    axes: np.ndarray
    explained: np.ndarray


def blocks_by_length(steps: pa.Array, width: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and matrix of equally long vectors, in blocks of a bounded size."""
    lengths = np.asarray(steps.value_lengths())
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        size = max(1, BLOCK // (int(length) * width))
        for part in (rows[i : i + size] for i in range(0, len(rows), size)):
            yield int(length), part, steps.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def pair_squares(centres: dict[int, np.ndarray], wide: set[int]):
    """Function that sums the squares of every dimension and of every sum of two, for all vectors of a task."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, steps in blocks_by_length(batch["steps"], width=(max(centres) + 1) // 2):
                left, right = np.triu_indices(length, 1)
                centred = (steps - centres[length]).astype(object if length in wide else np.int64)
                singles, pairs = (centred**2).sum(axis=0), ((centred[:, left] + centred[:, right]) ** 2).sum(axis=0)
                totals[length] = totals.get(length, 0) + np.concatenate([singles, pairs]).astype(object)
        for length, squares in totals.items():
            yield pa.record_batch({
                "length": pa.array([length] * len(squares), pa.int32()),
                "place": pa.array(range(len(squares)), pa.int32()),
                "squares": pa.array([Decimal(int(s)) for s in squares], pa.decimal128(38, 0)),
            })

    return summed


def covariance(n: int, rest: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Covariance of all dimensions, each entry rounded once, from the exact sums of ``pair_squares``.

    ``rest`` is the sum of each dimension's centred values.
    """
    d = len(rest)
    left, right = np.triu_indices(d, 1)
    sums = np.concatenate([rest, rest[left] + rest[right]])
    variances = n * squares - sums**2  # times n * n
    singles, pairs = variances[:d], variances[d:]
    out = np.diag((singles / (n * n)).astype(float))
    out[left, right] = out[right, left] = ((pairs - singles[left] - singles[right]) / (2 * n * n)).astype(float)
    return out


def principal_axes(spread: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The first eigenvectors over the roots of their eigenvalues, and their share of the variance.

    A direction in which nothing varies has no such axis: its column is NaN.
    """
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    varies = values > max(values.max(initial=0), 0) * len(spread) * 1e-11
    with np.errstate(invalid="ignore", divide="ignore"):
        axes = vectors / np.where(varies, np.sqrt(np.abs(values)), np.nan)
        return axes, np.where(varies, values, 0) / (np.trace(spread) or 1)


def whitened_rows(models: dict[int, Whitening]):
    """Function that adds each vector's exact deviation and its whitened components."""

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, steps in blocks_by_length(batch["steps"]):
                model = models[length]
                centred = steps - model.centre
                values = (centred - (model.rest / model.n).astype(float)) @ model.axes
                deviations = ((model.n * centred.astype(object) - model.rest) ** 2).sum(axis=1)
                ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
                yield pa.record_batch({
                    "vec_id": batch["vec_id"].take(pa.array(rows)),
                    "length": pa.array([length] * len(rows), pa.int32()),
                    "deviation": pa.array([Decimal(int(v)) for v in deviations], pa.decimal128(38, 0)),
                    "whitened": pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel())),
                })

    return whiten


def product_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of every two whitened components, over all vectors of a task."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths):
            values = batch["whitened"].filter(pa.array(lengths == length))
            values = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
            totals[length] = totals.get(length, 0) + (values.T @ values).ravel()
    for length, products in totals.items():
        yield pa.record_batch({
            "length": pa.array([length] * len(products), pa.int32()),
            "place": pa.array(range(len(products)), pa.int32()),
            "products": pa.array(products),
        })


def fit_whitening(steps: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening for each length of vector in ``steps``, an array column of integers.

    What reaches the driver is one row for every two dimensions.
    """
    entry = F.col("col")
    sums = steps.select(F.size("steps").alias("length"), F.posexplode("steps")).groupBy("length", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum(entry.cast("decimal(20,0)")).alias("total"),
        F.min(entry).alias("low"), F.max(entry).alias("high"),
    ).orderBy("length", "pos").collect()
    if not sums:
        return {}
    lengths = {r["length"]: r["n"] for r in sums}
    totals = {length: [int(r["total"]) for r in sums if r["length"] == length] for length in lengths}
    centres = {length: np.array([(2 * t + n) // (2 * n) for t in totals[length]]) for length, n in lengths.items()}
    wide = {r["length"] for r in sums if r["high"] - r["low"] >= SMALL_STEP}

    squares = steps.select("steps").mapInArrow(
        pair_squares(centres, wide), "length int, place int, squares decimal(38,0)"
    ).groupBy("length", "place").agg(F.sum("squares").alias("squares")).orderBy("length", "place").collect()
    found = {}
    for length, n in lengths.items():
        exact = [int(r["squares"]) for r in squares if r["length"] == length]
        rest = np.array([t - n * int(c) for t, c in zip(totals[length], centres[length])], object)
        axes, explained = principal_axes(covariance(n, rest, np.array(exact, object)), components)
        found[length] = Whitening(n, centres[length], rest, axes, explained)
    return found


def identity_error(rows: DataFrame, models: dict[int, Whitening]) -> float:
    """How far the covariance of the whitened vectors is from the identity at most, measured on all of them."""
    sums = rows.select("length", "whitened").mapInArrow(product_sums, "length int, place int, products double")
    worst = 0.0
    for r in sums.groupBy("length", "place").agg(F.sum("products").alias("products")).collect():
        model = models[r["length"]]
        i, j = divmod(r["place"], model.axes.shape[1])
        if not np.isnan(r["products"]):
            worst = max(worst, abs(r["products"] / model.n - (i == j)))
    return worst


def by_length(values: dict[int, Column], kind: str) -> Column:
    """The value for a row's ``length``."""
    pairs = [F.struct(F.lit(length), value.cast(kind)) for length, value in values.items()]
    return F.element_at(F.map_from_entries(F.array(*pairs).cast(f"array<struct<length:int,value:{kind}>>")), F.col("length"))


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: the vector's value on it, in standard deviations.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (how
    many vectors the whitening was fitted on), ``deviation`` (the squared
    distance from the mean, in steps of the grid and times n squared, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (see there).

    Vectors that are null, empty or hold a null or non-finite entry are left
    out.  Vectors of different lengths are whitened apart.  ``whitened`` is
    null on a component along which nothing varies, so everywhere if all
    vectors are equal.  Rows that repeat an id are vectors of their own, and a
    null id stays null.  Other columns are ignored.
    """
    item = F.col(vector_col).cast("array<double>")
    finite = F.forall(item, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    step = F.transform(item, lambda x: F.floor(F.greatest(F.least(x * GRID, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    steps = vectors.where(finite & (F.size(item) > 0)).select(F.col(id_col).cast("long").alias("vec_id"), step.alias("steps"))

    models = fit_whitening(steps, components)
    rows = stored(
        steps.mapInArrow(whitened_rows(models), "vec_id long, length int, deviation decimal(38,0), whitened array<double>"),
        "whitened_vectors",
    )
    error = identity_error(rows, models)
    n = by_length({length: F.lit(m.n) for length, m in models.items()}, "bigint")
    explained = by_length({length: F.array(*map(F.lit, m.explained.tolist())) for length, m in models.items()}, "array<double>")
    return rows.select("vec_id", "length", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation",
        F.when(~F.isnan("value"), F.col("value")).alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
