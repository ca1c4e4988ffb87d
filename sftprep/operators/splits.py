"""Train, validation and test splits.

Three ways to assign a split:

* ``hash``: md5 of a key (the record id, or the record content) decides,
  so the split never depends on partitioning, row order or reruns.  It is
  one projection with no shuffle.
* ``random``: a seeded uniform draw per row, as ``randomSplit`` does, in a
  single projection instead of one sorted pass per split.  Sizes follow the
  weights; which row lands where depends on partitioning.
* ``replay``: the rows that ``randomSplit`` itself picks, to reproduce the
  datasets of a job that used it.
"""

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftprep.functions.hashing import content_key, hash_fraction_key, split_by_hash
from sftprep.functions.prompts import training_text as _training_text
from sftprep.schema import END_MARKER, FIELDS, SEED, SPLIT_WEIGHTS, SPLITS

# Column order of a prepared example at the point where the batch job splits.
PREPARED_ORDER = ("instruction", "input", "output", "instruction_len", "input_len", "output_len", "text")


def cumulative_bounds(weights) -> list[float]:
    """Bounds between 0 and 1 that cut a uniform draw into shares of the given weights."""
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    return [0.0, *(w / sum(weights) for w in accumulate(weights))]


def assign_splits_hash(
    df: DataFrame, key: str = "record_id", weights=SPLIT_WEIGHTS, names=SPLITS, seed: int = SEED
) -> DataFrame:
    """Add ``split`` from md5('<seed>:<key>'): rows sharing a key share a split."""
    return df.withColumn("split", split_by_hash(hash_fraction_key(F.col(key), seed), weights, names))


def assign_splits_content_hash(
    df: DataFrame, cols=FIELDS, weights=SPLIT_WEIGHTS, names=SPLITS, seed: int = SEED
) -> DataFrame:
    """Add ``split`` keyed by the md5 of each text field, so equal examples share a split."""
    return df.withColumn("split", split_by_hash(hash_fraction_key(content_key(cols), seed), weights, names))


def assign_splits_random(df: DataFrame, weights=SPLIT_WEIGHTS, names=SPLITS, seed: int = SEED) -> DataFrame:
    """Add ``split`` from a seeded uniform draw per row; no sort, no shuffle."""
    bounds = cumulative_bounds(weights)
    u = F.rand(seed)
    expr = None
    for name, upper in zip(names[:-1], bounds[1:-1]):
        cond = F.col("_u") < F.lit(upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn("_u", u).withColumn("split", expr).drop("_u")


def assign_splits(df: DataFrame, weights=SPLIT_WEIGHTS, names=SPLITS, seed: int = SEED,
                  method: str = "random", key: str | None = None) -> DataFrame:
    """Add ``split``: ``random`` draws per row; ``hash`` keys by ``key``, or by content when it is None."""
    if method == "hash":
        if key:
            return assign_splits_hash(df, key=key, weights=weights, names=names, seed=seed)
        return assign_splits_content_hash(df, weights=weights, names=names, seed=seed)
    if method == "random":
        return assign_splits_random(df, weights=weights, names=names, seed=seed)
    raise ValueError(f"unknown split method {method!r}")


def replay_random_split(df: DataFrame, weights=SPLIT_WEIGHTS, names=SPLITS, seed: int = SEED) -> DataFrame:
    """The prepared columns of ``df`` with the ``split`` that ``randomSplit(weights, seed)`` puts each row in.

    ``randomSplit`` sorts every partition on all its columns and draws from the
    seed and the partition's number.  The rows it picks therefore equal those
    of any other job that splits the same examples read in the same partitions.
    """
    parts = df.select(*PREPARED_ORDER).randomSplit([float(w) for w in weights], seed)
    return reduce(DataFrame.union, [part.withColumn("split", F.lit(name)) for name, part in zip(names, parts)])


def training_examples(df: DataFrame, end_marker: str = END_MARKER, split: str | None = "train") -> DataFrame:
    """Rows of one split with ``text`` followed by the end-of-sequence marker."""
    rows = df.where(F.col("split") == F.lit(split)) if split else df
    return rows.withColumn("text", _training_text("text", end_marker))


def cross_split_duplicates(df: DataFrame, cols=FIELDS, names=SPLITS) -> DataFrame:
    """Examples, equal in every field, found in more than one split.

    One grouping on the exact text.  The splits seen are kept as one bit each,
    so every task reduces an example to a single row before the shuffle,
    however often it is repeated.
    """
    bits = {name: 1 << i for i, name in enumerate(names)}
    bit = F.coalesce(*[F.when(F.col("split") == name, F.lit(b)) for name, b in bits.items()])
    seen = df.select(*cols, bit.alias("_bit")).groupBy(*cols).agg(
        F.bit_or("_bit").alias("_bits"), F.count(F.lit(1)).alias("rows")
    )
    held = F.array_compact(F.array(*[F.when(F.col("_bits").bitwiseAND(b) > 0, F.lit(n)) for n, b in sorted(bits.items())]))
    return seen.where(F.bit_count("_bits") > 1).select(*cols, held.alias("splits"), "rows")
