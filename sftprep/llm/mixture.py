"""Mixing sources to target weights.

Documents get hash-random keys and are sorted by them within ranges of the key
space.  Prefix sums of their sizes, taken over the ranges first and then
inside each range, show where a source's budget ends.  A source asked for more
than it holds is passed over several times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sftprep.llm.storage import stored
from sftprep.llm.words import SPACE_CLASS

MAX_EPOCHS = 3
# Each source's key space is cut into 2**10 equal ranges.  Keys are hashes, so
# the ranges are even, also those of a source with a third of all documents.
RANGE_BITS = 10
SOURCE = ["_mix_source", "_mix_missing"]


def _source_key(source: Column) -> dict[str, Column]:
    """The source as two columns without nulls, so that ordinary joins match missing sources."""
    return dict(zip(SOURCE, [F.coalesce(source.cast("string"), F.lit("")), source.isNull()]))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """``source, weight``: the weights dealt to the sources in code-point order, null last, and repeated."""
    order = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), order % len(weights))
    return sources.select(source_col).distinct().select(F.col(source_col).alias("source"), turn.alias("weight"))


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The sources share the sum of all sizes by weight; none gets more than
    ``max_epochs`` times its size, and what it can't take goes to the others
    by weight.  Those shares are ``min(limit, level * weight)`` for one common
    level.  With the sources ordered by limit over weight, the level is the
    largest of "what the earlier ones leave, over the weights still to serve".
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(limit / F.col("weight"), *SOURCE)
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    unserved = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - before) / unserved
    return (
        sizes.withColumn("_mix_level", level)
        .withColumn("target", F.least(limit, F.max("_mix_level").over(everything) * F.col("weight")))
        .drop("_mix_level")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, size_col: str = "size", source_col: str = "source",
                id_cols: tuple[str, ...] = ("doc_id",), max_epochs: int = MAX_EPOCHS, seed: int = 42) -> DataFrame:
    """Say how much of each document a mixture of the sources takes.

    ``weights`` has one row per source: ``source`` (may be null) and a
    positive ``weight``; documents of other sources are left out.  The input
    comes back with ``source_size``, ``target`` and ``taken``, which replace
    columns of those names; names that begin with ``_mix_`` are reserved.
    ``taken`` counts repeats, is at most ``max_epochs`` times the document's
    size, and adds up to the source's target, rounded down: the document at
    which the budget ends is taken in part.  A null size counts as 0.

    The order depends on ``seed`` and ``id_cols`` alone, so reruns agree; rows
    with equal ids are ordered by size.  Where many rows may lack an id, name
    a column with their text or its hash as well, so that they are spread too.
    Only the list of sources, one row each, is ever handled by a single task.
    """
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    key = F.xxhash64(F.lit(seed), *id_cols)
    ranges = [*SOURCE, "_mix_range"]
    keyed = docs.drop("source_size", "target", "taken").withColumns(
        _source_key(F.col(source_col))
        | {"_mix_size": size, "_mix_key": key, "_mix_range": F.shiftright(key, 64 - RANGE_BITS)}
    )

    parts = stored(keyed.groupBy(*ranges).agg(F.sum("_mix_size").alias("_mix_part")), "mixture_ranges")
    sources = parts.groupBy(*SOURCE).agg(F.sum("_mix_part").alias("source_size"))
    wanted = weights.select(*[c.alias(n) for n, c in _source_key(F.col("source")).items()], "weight")
    targets = source_targets(sources.join(wanted, SOURCE), max_epochs).drop("weight")
    earlier = Window.partitionBy(*SOURCE).orderBy("_mix_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*ranges, F.coalesce(F.sum("_mix_part").over(earlier), F.lit(0)).alias("_mix_start"))

    inside = Window.partitionBy(*ranges).orderBy("_mix_key", "_mix_size")
    ahead = F.sum("_mix_size").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("_mix_start") - F.coalesce(ahead, F.lit(0))
    taken = epochs * F.col("_mix_size") + F.greatest(F.lit(0), F.least(F.col("_mix_size"), left))
    return (
        keyed.join(starts.join(targets, SOURCE), ranges)
        .withColumn("taken", taken.cast("long"))
        .drop(*ranges, "_mix_size", "_mix_key", "_mix_start")
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space unchanged."""
    pieces = F.split(text, rf"(?<=[^{SPACE_CLASS}])(?=[{SPACE_CLASS}])")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def take_mixture(mixed: DataFrame, size_col: str = "size", text_col: str = "text") -> DataFrame:
    """The mixture itself: each document as often as it is taken, the last time perhaps only its first words."""
    size = F.greatest(F.col(size_col), F.lit(1))
    part = F.col("taken") - (F.col("_mix_copy") - 1) * size
    cut = F.when(part >= size, F.col(text_col)).otherwise(first_words(F.col(text_col), part))
    copies = F.ceil(F.col("taken") / size).cast("int")
    return (
        mixed.where(F.col("taken") > 0)
        .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), copies)))
        .withColumn(text_col, cut)
        .drop("_mix_copy")
    )
