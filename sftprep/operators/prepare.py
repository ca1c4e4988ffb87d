"""The core transformation: clean, measure, length-filter, render."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftprep.functions.text import is_filled, word_count
from sftprep.operators.clean import clean_records
from sftprep.operators.measure import with_lengths_within, with_text
from sftprep.schema import MAX_OUTPUT_WORDS


def prepare_records(df: DataFrame, max_len: int = MAX_OUTPUT_WORDS, **templates) -> DataFrame:
    """Clean, add the three word lengths, keep ``output_len <= max_len``, add ``text``.

    Looks at one row at a time, so it runs unchanged on a stream.  Extra
    columns such as an id are carried through.
    """
    return (
        df.transform(clean_records)
        .transform(with_lengths_within, max_len=max_len)
        .transform(with_text, **templates)
    )


def stage_flags(df: DataFrame, max_len: int = MAX_OUTPUT_WORDS) -> DataFrame:
    """Add booleans ``cleaned`` and ``kept``: does the row pass cleaning, and the length filter too.

    Trimming spaces does not change a word count, so the raw output is measured.
    """
    cleaned = is_filled("instruction") & is_filled("output")
    return df.withColumns(
        {"cleaned": cleaned, "kept": cleaned & (word_count("output") <= F.lit(max_len))}
    )


def dropped_records(df: DataFrame, max_len: int = MAX_OUTPUT_WORDS) -> DataFrame:
    """Rows ``prepare_records`` removes, with ``reason`` and, for long ones, ``output_len``.

    Reasons, first match wins: ``blank_instruction``, ``blank_output``,
    ``too_long``.  Together with ``prepare_records`` every input row is
    accounted for exactly once.
    """
    output_len = word_count("output")
    reason = (
        F.when(~is_filled("instruction"), F.lit("blank_instruction"))
        .when(~is_filled("output"), F.lit("blank_output"))
        .when(output_len > F.lit(max_len), F.lit("too_long"))
    )
    return (
        df.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .withColumn(
            "output_len",
            F.when(F.col("reason") == "too_long", output_len).cast("int"),
        )
    )


STAGES = ("loaded", "cleaned", "filtered")


def stage_counts(df: DataFrame, max_len: int = MAX_OUTPUT_WORDS) -> DataFrame:
    """Rows loaded, left after cleaning and left after the length filter, in one pass."""
    counts = stage_flags(df, max_len).agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if("cleaned").alias("cleaned"),
        F.count_if("kept").alias("filtered"),
    )
    return unpivot_stages(counts)


def unpivot_stages(counts: DataFrame) -> DataFrame:
    """One row per stage from a one-row frame with a column per stage."""
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in STAGES]))
    )
