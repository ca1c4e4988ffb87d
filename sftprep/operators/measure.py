"""Word lengths, the response-length filter and the output projection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftprep.functions.prompts import render_prompt
from sftprep.functions.prompts import training_text as _training_text
from sftprep.functions.text import word_count
from sftprep.schema import END_MARKER, FIELDS, MAX_OUTPUT_WORDS, OUTPUT_COLUMNS


def with_lengths(df: DataFrame, cols=FIELDS) -> DataFrame:
    """Add ``<field>_len``, the word count of each field, as an int."""
    return df.withColumns({f"{c}_len": word_count(c) for c in cols})


def limit_length(df: DataFrame, col: str = "output_len", max_len: int = MAX_OUTPUT_WORDS) -> DataFrame:
    """Keep rows whose ``col`` is at most ``max_len``; the bound is inclusive."""
    return df.where(F.col(col) <= F.lit(max_len))


def with_lengths_within(
    df: DataFrame, max_len: int = MAX_OUTPUT_WORDS, cols=FIELDS, col: str = "output_len"
) -> DataFrame:
    """``with_lengths`` then ``limit_length``, with each count computed once.

    Catalyst pushes a filter on a computed column below the projection that
    computes it, so the separate steps count the response's words twice.
    Here one projection computes the lengths and emits the row through
    ``inline`` of a zero- or one-element array; subexpression elimination
    then shares the count between the test and the output, and the whole
    step stays in one generated stage.
    """
    lengths = {f"{c}_len": word_count(c) for c in cols}
    row = F.struct(*[F.col(c) for c in df.columns], *[v.alias(k) for k, v in lengths.items()])
    keep = lengths[col] <= F.lit(max_len)
    return df.select(F.inline(F.when(keep, F.array(row)).otherwise(F.array())))


def with_text(df: DataFrame, **templates) -> DataFrame:
    """Add ``text``, the rendered prompt of the row's three fields."""
    return df.withColumn("text", render_prompt(**templates))


def training_text(df: DataFrame, end_marker: str = END_MARKER, **templates) -> DataFrame:
    """Set ``text`` to the rendered prompt followed directly by the end-of-sequence marker.

    Cleans nothing itself: apply it to cleaned rows, or to raw rows to
    train on them as they are (a null required field then gives null text).
    """
    return df.withColumn("text", _training_text(render_prompt(**templates), end_marker))


def select_output(df: DataFrame, keep=()) -> DataFrame:
    """Project to the seven written columns, in order, after any ``keep`` columns."""
    return df.select(*keep, *OUTPUT_COLUMNS)


def preview(df: DataFrame, col: str = "text", n: int = 1, chars: int = 300, order_by=("record_id",),
            keep=("record_id",)) -> DataFrame:
    """The first ``chars`` characters of ``col`` for the first ``n`` rows in ``order_by`` order.

    A top-``n`` of the ordering: each task keeps its own first ``n`` rows
    and only those are merged, so the whole table is never sorted.  With no
    ``order_by``, "first" is whichever rows Spark returns first.
    """
    first = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    return first.select(*[k for k in keep if k in df.columns], F.substring(col, 1, chars).alias("preview"))
