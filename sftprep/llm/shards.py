"""Shards of nearly equal size in which equal texts lie together.

Texts are ordered by a hash.  A sample of their keys, weighted by size, gives
splitters that cut the order into many small ranges; a text that holds much of
the corpus is a splitter itself and gets a range of its own.  The ranges are
measured, those larger than a shard are subdivided, and then they are dealt to
the shards, the largest first.
"""

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sftprep.llm.storage import stored

# Splitters for each shard, and sampled keys for each splitter.
RANGES_PER_SHARD = 32
KEYS_PER_RANGE = 64
# A range larger than a shard is subdivided into parts of about this share of one.
PART_OF_SHARD = 8


def listed(values: list[int]) -> Column:
    """An array of fixed numbers, written as one text, which Spark parses once."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>") if values else F.array().cast("array<bigint>")


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of the range a key lies in: odd for the splitters themselves, even for the keys between them."""
    table = listed(splitters)
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]
    below = F.aggregate(
        listed(steps), F.lit(0).cast("long"),
        lambda at, step: F.when(F.get(table, at + step - 1) < key, at + step).otherwise(at),
    )
    return (2 * below + F.coalesce(F.get(table, below) == key, F.lit(False)).cast("int")).cast("int")


def choose_splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut the rows into ``ranges`` parts of about equal size, from a sample weighted by size."""
    wanted = ranges * KEYS_PER_RANGE
    chance = F.pmod(F.xxhash64("_row"), F.lit(1 << 30)) / float(1 << 30)
    draws = F.floor(F.col("_size") * (wanted / max(total, 1)) + chance).cast("int")
    sample = rows.select(F.explode(F.array_repeat("_key", draws)).alias("key"))
    shares = [i / ranges for i in range(1, ranges)]
    return sorted(set(sample.agg(F.percentile_approx("key", shares, 20 * ranges)).first()[0] or []))


def measured(rows: DataFrame, part: Column, n: int) -> list[int]:
    """Size of each of ``n`` parts."""
    sizes = {r["part"]: r["size"] for r in rows.groupBy(part.alias("part")).agg(F.sum("_size").alias("size")).collect()}
    return [sizes.get(i, 0) for i in range(n)]


def deal(sizes: list[int], shards: int) -> list[int]:
    """A shard for each part: the largest part left always goes to the emptiest shard."""
    filled = [(0, shard) for shard in range(shards)]
    dealt = [0] * len(sizes)
    for part in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, shard = heapq.heappop(filled)
        dealt[part] = shard
        heapq.heappush(filled, (size + sizes[part], shard))
    return dealt


def assign_shards(docs: DataFrame, size_col: str = "size", key_col: str = "text_key", shards: int = 24) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's place in its shard, from 0 without gaps.

    ``key_col`` holds a 64-bit hash of what should stay together, such as the
    text.  Rows with equal keys share a shard unless they are larger than one;
    then they are spread evenly.  Slots follow the order of the input.

    A null size counts as 0, and rows with a null key count as equal.  Rows may
    repeat.  All columns are kept; ``shard`` and ``slot`` replace earlier ones,
    and names that begin with an underscore are reserved.
    """
    numbered = docs.drop("shard", "slot").withColumns({
        "_row": F.monotonically_increasing_id(), "_size": F.coalesce(F.col(size_col), F.lit(0)).cast("long"),
        "_key": F.coalesce(F.col(key_col), F.lit(0)).cast("long"),
    })
    rows = stored(numbered, "rows_to_shard")
    total = rows.agg(F.sum("_size")).first()[0] or 0
    splitters = choose_splitters(rows, total, shards * RANGES_PER_SHARD)

    key_range = range_of(F.col("_key"), splitters)
    sizes = measured(rows, key_range, 2 * len(splitters) + 1)
    full = max(total / shards, 1)
    parts = [math.ceil(PART_OF_SHARD * size / full) if size > full else 1 for size in sizes]
    before = [sum(parts[:i]) for i in range(len(parts))]
    part = (F.get(listed(before), key_range) + F.pmod(F.xxhash64("_row"), F.get(listed(parts), key_range))).cast("int")
    dealt = deal(measured(rows, part, sum(parts)), shards)

    # Rows are numbered within their part of the input, and each part starts where the one before it ends.
    placed = rows.withColumns({"shard": F.get(listed(dealt), part).cast("int"), "_stretch": F.shiftright("_row", 33)})
    stretch = ["shard", "_stretch"]
    earlier = Window.partitionBy("shard").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*stretch).count().select(*stretch, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*stretch).orderBy("_row"))
    return (
        placed.withColumn("_place", place).join(starts, stretch)
        .withColumn("slot", F.col("_start") + F.col("_place") - 1)
        .drop("_row", "_size", "_key", "_stretch", "_place", "_start")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, ``shard=<n>``, its rows in the order of their slots."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    in_order.write.partitionBy("shard").parquet(path)
