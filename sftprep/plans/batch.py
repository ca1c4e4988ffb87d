"""The batch job: landed JSON records in; report, quarantine and three splits out.

    read -> clean -> measure -> keep output_len <= 400 -> render
         -> statistics report (eda_stats)
         -> dropped records and rejected files (quarantine tables)
         -> split 80/10/10 -> train, validation, test (Parquet)

The input is read, parsed and measured once, into a working folder that is
partitioned by split, with a part of its own for dropped records.  Counts and
all outputs are taken from there, and the folder is removed afterwards.
"""

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftprep.functions.prompts import render_prompt
from sftprep.functions.text import is_filled, trim_spaces, word_count
from sftprep.operators import splits as split_ops
from sftprep.operators import stats
from sftprep.schema import FIELDS, LENGTHS, MAX_OUTPUT_WORDS, SEED, SPLIT_WEIGHTS, SPLITS
from sftprep.session import working_table
from sftprep.sources import large_files, outputs
from sftprep.sources import records as rec

log = logging.getLogger(__name__)

# Where the working folder keeps records that go to no split.
DROPPED = "dropped"
# Files up to this size are parsed whole, each in one task, which takes about ten times as much memory.
WHOLE_BYTES = 16 << 20


@dataclass
class JobResult:
    output: str
    stages: dict = field(default_factory=dict)
    splits: dict = field(default_factory=dict)


@contextmanager
def landed_records(spark: SparkSession, path: str, input_format: str = "json", mode: str = "PERMISSIVE",
                   whole_bytes: int = WHOLE_BYTES) -> Iterator[DataFrame]:
    """Every record of the landed files, in the form of ``records.parse_files``, while the block lasts.

    ``json`` reads JSON files, ``record-table`` a Parquet table of them.  Files
    with more bytes than ``whole_bytes`` are read in pieces, which many tasks share.
    """
    if input_format == "record-table":
        yield rec.parse_files(spark.read.parquet(path).select("file_path", "content"), mode)
    elif input_format == "json":
        with working_table(large_files.read_pieces(spark, path, whole_bytes), "file_pieces") as pieces:
            records = rec.parse_files(rec.read_files(spark, path, up_to=whole_bytes), mode)
            yield records if pieces.isEmpty() else records.unionByName(large_files.parse_large_files(pieces, mode))
    else:
        raise ValueError(f"unknown input format {input_format!r}")


def measure_records(raw: DataFrame, max_len: int = MAX_OUTPUT_WORDS) -> DataFrame:
    """Every record read, cleaned and measured, with ``drop_reason`` null when kept.

    ``raw`` has the form of ``records.parse_files``.
    """
    blank_instruction = ~is_filled("instruction")
    blank_output = ~is_filled("output")
    cleaned = raw.select(
        "file_path",
        "file_reason",
        "pos",
        blank_instruction.alias("_bi"),
        blank_output.alias("_bo"),
        *[trim_spaces(c).alias(c) for c in ("instruction", "output")],
        F.coalesce(trim_spaces("input"), F.lit("")).alias("input"),
    )
    measured = cleaned.withColumns({f"{c}_len": word_count(c) for c in FIELDS})
    reason = (
        F.when(F.col("_bi"), F.lit("blank_instruction"))
        .when(F.col("_bo"), F.lit("blank_output"))
        .when(F.col("output_len") > F.lit(max_len), F.lit("too_long"))
    )
    return measured.withColumn("drop_reason", reason).drop("_bi", "_bo")


def place_records(rows: DataFrame, split_method: str, weights=SPLIT_WEIGHTS, seed: int = SEED) -> DataFrame:
    """Add the ``split`` of every record that is kept; the others are marked as dropped."""
    if split_method == "random":
        placed = split_ops.assign_splits_random(rows, weights=weights, seed=seed)
    elif split_method == "content-hash":
        whole = [F.coalesce(c, F.lit("")) for c in FIELDS]
        placed = split_ops.assign_splits_content_hash(rows, cols=whole, weights=weights, seed=seed)
    else:
        raise ValueError(f"unknown split method {split_method!r}")
    is_kept = F.col("pos").isNotNull() & F.col("drop_reason").isNull()
    return placed.withColumn("split", F.when(is_kept, F.col("split")).otherwise(F.lit(DROPPED)))


def write_outputs(staged: DataFrame, output: str, max_len: int) -> JobResult:
    """Write report, quarantine tables and splits from the measured records, and count the rows of every stage."""
    spark = staged.sparkSession
    measured = staged.where(F.col("pos").isNotNull())
    blank = F.coalesce(F.col("drop_reason").startswith("blank"), F.lit(False))
    stages = measured.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(~blank).alias("cleaned"),
        F.count_if(F.col("drop_reason").isNull()).alias("filtered"),
    ).first().asDict()
    log.info("records loaded: %d", stages["loaded"])
    log.info("records after cleaning: %d", stages["cleaned"])
    log.info("records after length filter (output_len <= %d): %d", max_len, stages["filtered"])

    kept = staged.where(F.col("split") != DROPPED).withColumn("text", render_prompt())
    dropped = measured.where(F.col("split") == DROPPED).select(
        "file_path", F.col("drop_reason").alias("reason"), *FIELDS,
        F.when(F.col("drop_reason") == "too_long", F.col("output_len")).alias("output_len"),
    )
    rejected = staged.where(F.col("file_reason").isNotNull()).select("file_path", F.col("file_reason").alias("reason"))
    # The outputs do not depend on each other, so their jobs are submitted together and share the cores.
    writes = [
        lambda: outputs.write_report(stats.eda_report(kept), output),
        lambda: dropped.write.mode("overwrite").parquet(f"{output}/dropped"),
        lambda: rejected.distinct().write.mode("overwrite").parquet(f"{output}/rejected_files"),
        lambda: outputs.copy_splits(kept, output),
    ]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()

    summary = outputs.read_report(spark, output).select("instruction_len_describe").first()[0]
    for row, statistic in summary["summary"].items():
        log.info("words, %s: %s", statistic, ", ".join(f"{c} {summary[c][row]}" for c in LENGTHS))
    sizes = {n: spark.read.parquet(f"{output}/{n}").count() for n in SPLITS}
    for n in SPLITS:
        log.info("%s size: %d", n, sizes[n])
    return JobResult(output=output, stages=stages, splits=sizes)


def prepare_dataset(
    spark: SparkSession,
    input: str,
    output: str,
    input_format: str = "json",
    split_method: str = "random",
    weights=SPLIT_WEIGHTS,
    seed: int = SEED,
    max_len: int = MAX_OUTPUT_WORDS,
    mode: str = "PERMISSIVE",
    whole_bytes: int = WHOLE_BYTES,
) -> JobResult:
    """Run the whole batch job from ``input`` to ``output``, replacing earlier output."""
    output = output.rstrip("/")
    with landed_records(spark, input, input_format, mode, whole_bytes) as raw:
        placed = place_records(measure_records(raw, max_len), split_method, weights, seed)
        with working_table(placed, "splits", "split") as staged:
            return write_outputs(staged, output, max_len)
