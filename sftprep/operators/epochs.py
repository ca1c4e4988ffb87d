"""Trainer input for one epoch, shuffled and dealt into batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sftprep.operators.tokenize import model_token_columns
from sftprep.schema import MAX_SEQ_LEN, SEED
from sftprep.session import working_table

BATCH_SIZE = 2
# Batches whose gradients are added up before the weights change.
BATCHES_PER_STEP = 4


def with_rank(in_order: DataFrame) -> DataFrame:
    """Add ``rank``, from 0, to a stored table with the ``place`` its rows had when they were sorted in ranges."""
    ranged = in_order.withColumn("_range", F.shiftright("place", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range is all that a single task sees.
    starts = ranged.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    rank = F.col("_start") + F.col("place").bitwiseAND((1 << 33) - 1)
    return ranged.join(starts, "_range").withColumn("rank", rank).drop("_range", "_start", "place")


def write_training_epoch(examples: DataFrame, tokenizer: str, path: str, seed: int = SEED, batch_size: int = BATCH_SIZE,
                         batches_per_step: int = BATCHES_PER_STEP, max_len: int = MAX_SEQ_LEN) -> None:
    """Write ``step, batch, record_id, input_ids`` so that the files, read in the order of their names, give the batches in order.

    ``examples`` has ``record_id`` and ``text``.  The order comes from a hash of
    the seed, the id and the copy's number, so it is the same on every run and
    repeated examples do not stay together.
    """
    copies = examples.groupBy("record_id", "text").agg(F.count(F.lit(1)).alias("copies"))
    each = copies.select("record_id", "text", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    key = F.xxhash64(F.lit(seed), "record_id", "copy")
    shuffled = each.withColumn("key", key).repartitionByRange("key", "record_id").sortWithinPartitions("key", "record_id", "copy")
    with working_table(shuffled.select("record_id", "text", F.monotonically_increasing_id().alias("place")), "epoch") as rows:
        batch = F.floor(F.col("rank") / batch_size)
        dealt = with_rank(rows).withColumn("batch", batch).withColumn("step", F.floor(F.col("batch") / batches_per_step))
        in_files = dealt.repartitionByRange("batch").sortWithinPartitions("batch", "rank")
        coded = in_files.withColumn("input_ids", model_token_columns(F.col("text"), tokenizer, max_len)["input_ids"])
        coded.select("step", "batch", "record_id", "input_ids").write.parquet(path)
