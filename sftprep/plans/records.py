"""Jobs over ``instruction_records``: cleaning, measuring, rendering, accounting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftprep.functions.prompts import inference_prompt as _inference_prompt
from sftprep.functions.prompts import render_prompt as _render_prompt
from sftprep.operators import clean, measure, prepare
from sftprep.session import work_dir
from sftprep.sources.tables import read_table

PREPARED_COLUMNS = (
    "record_id",
    "instruction",
    "input",
    "output",
    "instruction_len",
    "input_len",
    "output_len",
    "text",
)


def records(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """``instruction_records``, optionally narrowed to ``columns``."""
    table = read_table(spark, root, "instruction_records")
    return table if columns is None else table.select(*columns)


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """Prepared examples with their record id, in the prepared column order."""
    rows = records(spark, root, ("record_id", "instruction", "input", "output"))
    return prepare.prepare_records(rows).select(*PREPARED_COLUMNS)


def measured(spark: SparkSession, root: str, lengths: tuple[str, ...] = ()) -> DataFrame:
    """The prepared examples' ids, required fields and word counts, for jobs that only count.

    Counts the response, which decides what is kept, and the fields in
    ``lengths``; the optional context is neither read nor measured.
    """
    rows = clean.require_text(records(spark, root, ("record_id", "instruction", "output")))
    trimmed = clean.trim_text(rows, cols=clean.REQUIRED)
    return measure.with_lengths_within(trimmed, cols=(*lengths, "output"))


def require_text(spark: SparkSession, root: str) -> DataFrame:
    """Records whose instruction and output hold something besides spaces; all columns as delivered."""
    return clean.require_text(records(spark, root))


def trim_text(spark: SparkSession, root: str) -> DataFrame:
    """Every record with U+0020 stripped from both ends of its three text fields."""
    return clean.trim_text(records(spark, root)).select("record_id", "instruction", "input", "output")


def fill_optional(spark: SparkSession, root: str) -> DataFrame:
    """Every record id with its context, the empty string where it is missing."""
    return clean.fill_optional(records(spark, root)).select("record_id", "input")


def clean_records(spark: SparkSession, root: str) -> DataFrame:
    """Records fit to measure: blank ones dropped, spaces trimmed, missing context filled."""
    return clean.clean_records(records(spark, root))


def with_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the three raw fields of every record, the stand-in for token counts."""
    return measure.with_lengths(records(spark, root, ("record_id", "instruction", "input", "output"))).select(
        "record_id", "instruction_len", "input_len", "output_len"
    )


def limit_length(spark: SparkSession, root: str) -> DataFrame:
    """Records whose response has at most 400 words, with that count."""
    rows = records(spark, root, ("record_id", "output"))
    return measure.limit_length(measure.with_lengths(rows, cols=("output",))).select(
        "record_id", "output_len"
    )


def render_prompt(spark: SparkSession, root: str) -> DataFrame:
    """The prompt text of every raw record, template chosen by whether context is present."""
    return records(spark, root).select("record_id", _render_prompt().alias("text"))


def prepare_records(spark: SparkSession, root: str) -> DataFrame:
    """The core transformation: cleaned, measured, length-filtered, rendered examples."""
    return prepared(spark, root)


def select_output(spark: SparkSession, root: str) -> DataFrame:
    """Prepared examples in the seven-column layout the splits are written in."""
    return measure.select_output(prepared(spark, root))


def inference_prompt(spark: SparkSession, root: str) -> DataFrame:
    """For each prepared example, the prompt a model completes: text up to the response header."""
    return prepared(spark, root).select("record_id", _inference_prompt().alias("prompt"))


def dropped_records(spark: SparkSession, root: str) -> DataFrame:
    """Dropped records and reasons, written as a quarantine table and read back."""
    path = work_dir(spark, "dropped_records")
    rows = records(spark, root, ("record_id", "instruction", "output"))
    prepare.dropped_records(rows).select("record_id", "reason", "output_len").write.parquet(path)
    return spark.read.parquet(path)


def preview_example(spark: SparkSession, root: str, chars: int = 300) -> DataFrame:
    """Start of the prepared example with the smallest record id."""
    return measure.preview(prepared(spark, root), chars=chars)


def stage_counts_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered, cleaned and kept per source; one partial-aggregated pass."""
    flags = prepare.stage_flags(records(spark, root, ("source", "instruction", "output")))
    return flags.groupBy("source").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if("cleaned").alias("cleaned"),
        F.count_if("kept").alias("kept"),
    )
