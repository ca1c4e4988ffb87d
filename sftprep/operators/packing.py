"""Training sequences packed into blocks of a fixed number of tokens.

Most examples are far shorter than the sequences a model can learn from, and
what is left of a block would be padding.  Which lengths share a block follows
from the number of sequences of each length alone, so the plan is small however
many sequences there are.  Each sequence then finds its block by its rank among
those of its length.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sftprep.operators.tokenize import tokenize_with
from sftprep.schema import MAX_SEQ_LEN
from sftprep.session import working_table


class Filling(NamedTuple):
    """A number of blocks with the same content: pairs of a length and how many sequences of it each block has."""

    blocks: int
    content: tuple[tuple[int, int], ...]


def plan_blocks(counts: Mapping[int, int], size: int) -> list[Filling]:
    """Fill blocks of ``size`` tokens with ``counts[length]`` sequences of each length, best fit first, from the longest down.

    The result is what placing the sequences one by one would give, but blocks
    with equal content are handled together: each length adds two fillings at
    most beyond those it completes.
    """
    by_space: dict[int, list[Filling]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for space in sorted(s for s in by_space if s >= length):
            fits, waiting = space // length, by_space.pop(space)
            while waiting and left:
                blocks, content = waiting.pop()
                full = min(blocks, left // fits)
                part = left % fits if full < blocks else 0
                for number, each in ((full, fits), (min(part, 1), part)):
                    if number:
                        by_space.setdefault(space - each * length, []).append(Filling(number, (*content, (length, each))))
                        left -= number * each
                        blocks -= number
                if blocks:
                    waiting.append(Filling(blocks, content))
            if waiting:
                by_space.setdefault(space, []).extend(waiting)
            if not left:
                break
        fits = size // length
        for number, each in ((left // fits, fits), (min(left % fits, 1), left % fits)):
            if number:
                by_space.setdefault(size - each * length, []).append(Filling(number, ((length, each),)))
    return [filling for space in sorted(by_space) for filling in by_space[space]]


def places(plan: list[Filling]) -> list[tuple[int, int, int, int, int]]:
    """``n_tokens, from_rank, to_rank, first_block, each``: which ranks of a length go to which blocks, ``each`` to a block."""
    used: dict[int, int] = {}
    first, rows = 0, []
    for blocks, content in plan:
        for length, each in content:
            start = used.get(length, 0)
            used[length] = start + blocks * each
            rows.append((length, start, used[length], first, each))
        first += blocks
    return rows


def write_packed_sequences(examples: DataFrame, tokenizer: str, path: str, size: int = MAX_SEQ_LEN) -> None:
    """Encode ``record_id, text``, pack the sequences into blocks of at most ``size`` tokens and write them to ``path``.

    One row per block: ``block`` (from 0), ``n_tokens``, ``input_ids``,
    and for each of its sequences ``record_ids`` and ``lengths``, from which a
    trainer sets positions and keeps sequences from attending to each other.
    Longer sequences are cut to ``size`` ids; rows without text are left out.
    Blocks with like content are neighbours, so shuffle them before training.

    The encoded sequences are stored sorted by length within each task's part,
    where the ranks of a length are then consecutive.  So a length that a third
    of all sequences have takes no task of its own.
    """
    spark = examples.sparkSession
    coded = tokenize_with(examples.where(F.col("text").isNotNull()).select("record_id", "text"), tokenizer, max_len=size)
    in_order = coded.where("n_tokens > 0").select("record_id", "input_ids", "n_tokens").sortWithinPartitions("n_tokens", "record_id")
    with working_table(in_order.withColumn("place", F.monotonically_increasing_id()), "sequences") as rows:
        parted = rows.withColumn("part", F.shiftright("place", 33))
        runs = parted.groupBy("n_tokens", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first_place"))
        with working_table(runs, "length_runs") as runs:
            # One row for each length, of which there are no more than ``size``.
            counts = {r["n_tokens"]: r["n"] for r in runs.groupBy("n_tokens").agg(F.sum("n").alias("n")).collect()}
            plan = spark.createDataFrame(
                places(plan_blocks(counts, size)), "n_tokens int, from_rank bigint, to_rank bigint, first_block bigint, each int"
            )
            earlier = Window.partitionBy("n_tokens").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
            starts = runs.select("n_tokens", "part", "first_place", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
            ranked = parted.join(starts, ["n_tokens", "part"]).withColumn("rank", F.col("start") + F.col("place") - F.col("first_place"))
            here = (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
            placed = ranked.join(F.broadcast(plan), "n_tokens").where(here)
            block = F.col("first_block") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("each"))
            members = F.sort_array(F.collect_list(F.struct(-F.col("n_tokens"), "rank", "record_id", "input_ids")))
            packed = placed.groupBy(block.alias("block")).agg(members.alias("members")).select(
                "block", F.flatten("members.input_ids").alias("input_ids"), F.col("members.record_id").alias("record_ids"),
                F.transform("members", lambda m: F.size(m["input_ids"])).alias("lengths"),
            )
            packed.select("block", F.size("input_ids").alias("n_tokens"), "input_ids", "record_ids", "lengths").write.parquet(path)
