"""Profiles of prepared examples: counts, summaries, histograms, quantiles.

All are plain hash aggregates with map-side partial aggregation, so the
shuffled data is one small row per group and task whatever the input size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftprep.schema import LENGTHS, SPLITS

SUMMARIES = ("count", "mean", "stddev", "min", "max")


def _summary_aggs(cols):
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    return aggs


def _stack_summaries(wide: DataFrame, cols, keys=()) -> DataFrame:
    """Turn ``<col>__<summary>`` columns into one row per summary, values as double."""
    entries = []
    for s in SUMMARIES:
        entries.append(
            F.struct(
                F.lit(s).alias("summary"),
                *[F.col(f"{c}__{s}").cast("double").alias(c) for c in cols],
            )
        )
    return wide.select(*keys, F.inline(F.array(*entries)))


def describe_lengths(df: DataFrame, cols=LENGTHS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each length.

    Five rows keyed by ``summary``.  One row gives a null stddev; no rows
    give count 0 and nulls elsewhere.
    """
    return _stack_summaries(df.agg(*_summary_aggs(cols)), cols)


def describe_lengths_by(df: DataFrame, key: str, cols=LENGTHS) -> DataFrame:
    """``describe_lengths`` for each value of ``key`` present in the data."""
    return _stack_summaries(df.groupBy(key).agg(*_summary_aggs(cols)), cols, keys=(key,))


def bucket_of(c, width: int = 10):
    """Lower bound of the width-``width`` bucket holding ``c``, as bigint."""
    return (F.floor(F.col(c) / F.lit(width)) * F.lit(width)).cast("bigint")


def length_histogram(df: DataFrame, col: str = "instruction_len", width: int = 10) -> DataFrame:
    """Rows per non-empty bucket of ``col``, ascending by bucket."""
    return df.groupBy(bucket_of(col, width).alias("bucket")).count().orderBy("bucket")


def length_histograms(df: DataFrame, cols=LENGTHS, width: int = 10) -> DataFrame:
    """``length_histogram`` of several columns at once, keyed by ``field`` and ``bucket``."""
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in cols]))
    )
    return long.groupBy("field", bucket_of("value", width).alias("bucket")).count()


def has_input(col: str = "input_len"):
    """The strings 'true' and 'false': does the example carry context."""
    return (F.col(col) > F.lit(0)).cast("string")


def input_presence(df: DataFrame, col: str = "input_len") -> DataFrame:
    """Rows with and without context; an empty class is absent."""
    return df.groupBy(has_input(col).alias("has_input")).count()


def input_presence_by(df: DataFrame, key: str, col: str = "input_len") -> DataFrame:
    """``input_presence`` for each value of ``key``."""
    return df.groupBy(key, has_input(col).alias("has_input")).count()


def split_sizes(df: DataFrame, names=SPLITS, col: str = "split") -> DataFrame:
    """Rows per named split, 0 for an empty one, from a single aggregate."""
    counts = df.agg(*[F.count_if(F.col(col) == F.lit(n)).alias(n) for n in names])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("split"), F.col(n).alias("rows")) for n in names]))
    )


def approx_quantiles(df: DataFrame, cols=LENGTHS, qs=(0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of several columns in one pass.

    ``percentile_approx`` keeps a bounded sketch per task, so the cost does
    not grow with the data beyond the scan; the rank error is about
    ``1/accuracy`` of the row count.  No rows give null values.
    """
    wide = df.agg(
        *[F.percentile_approx(c, [float(q) for q in qs], accuracy).alias(c) for c in cols]
    )
    entries = []
    for c in cols:
        for i, q in enumerate(qs):
            entries.append(
                F.struct(
                    F.lit(c).alias("field"),
                    F.lit(float(q)).alias("q"),
                    F.get(F.col(c), i).cast("int").alias("value"),
                )
            )
    return wide.select(F.inline(F.array(*entries)))


def _as_text(c):
    return F.col(c).cast("string")


def _exact_moments(cols):
    """Per-group count, exact integer sums of values and squares, min and max."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        # One square fits a long; the sums are accumulated as decimal(38,0),
        # because squares summed over 10^11 rows pass a long's range and the
        # sums must stay exact.
        v = F.col(c).cast("long")
        aggs += [
            F.sum(v.cast("decimal(38,0)")).alias(f"{c}__sum"),
            F.sum((v * v).cast("decimal(38,0)")).alias(f"{c}__sumsq"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    return aggs


def _summary_from_moments(cols):
    """Count, mean, sample stddev, min and max folded from per-group moments.

    Sums are exact integers, so ``n * sumsq - sum^2`` is exact and the sample
    variance carries only the final division's rounding.
    """
    n = F.sum("n").cast("decimal(38,0)")
    out = [F.sum("n").alias("count")]
    for c in cols:
        total = F.sum(f"{c}__sum")
        squares = F.sum(f"{c}__sumsq")
        numerator = (n * squares - total * total).cast("double")
        nd = n.cast("double")
        out += [
            (total.cast("double") / nd).alias(f"{c}__mean"),
            F.when(n > 1, F.sqrt(F.greatest(numerator, F.lit(0.0)) / (nd * (nd - 1)))).alias(f"{c}__stddev"),
            F.min(f"{c}__min").alias(f"{c}__min"),
            F.max(f"{c}__max").alias(f"{c}__max"),
        ]
    return out


def eda_report(df: DataFrame, col: str = "instruction_len", width: int = 10) -> DataFrame:
    """The statistics document: length summaries, histogram, input presence.

    One row with ``instruction_len_describe`` (a map from each summary column
    to a map from row position to the value as text),
    ``instruction_len_histogram`` (ascending by bucket) and
    ``input_presence`` (ordered by class).

    The examples are scanned once.  A partial-aggregated group-by on the
    bucket keeps exact moments and the with-context count per bucket; one
    final global aggregate over those few rows folds all three profiles.
    """
    groups = df.groupBy(bucket_of(col, width).alias("bucket")).agg(
        *_exact_moments(LENGTHS), F.count_if(F.col("input_len") > 0).alias("n_with_input")
    )
    folded = groups.agg(
        *_summary_from_moments(LENGTHS),
        F.sort_array(F.collect_list(F.struct("bucket", F.col("n").alias("count")))).alias("instruction_len_histogram"),
        F.sum("n_with_input").alias("_with"),
    )
    positions = [F.lit(str(i)) for i in range(len(SUMMARIES))]

    def by_position(values):
        return F.map_from_arrays(F.array(*positions), F.array(*values))

    def column_values(c):
        count = F.coalesce(F.col("count"), F.lit(0)).cast("string")
        return [count] + [_as_text(f"{c}__{s}") for s in SUMMARIES[1:]]

    describe = F.create_map(
        F.lit("summary"),
        by_position([F.lit(s) for s in SUMMARIES]),
        *[x for c in LENGTHS for x in (F.lit(c), by_position(column_values(c)))],
    )
    total = F.coalesce(F.col("count"), F.lit(0))
    with_input = F.coalesce(F.col("_with"), F.lit(0))
    classes = F.array(
        F.struct(F.lit("false").alias("has_input"), (total - with_input).alias("count")),
        F.struct(F.lit("true").alias("has_input"), with_input.alias("count")),
    )
    return folded.select(
        describe.alias("instruction_len_describe"),
        "instruction_len_histogram",
        F.filter(classes, lambda e: e["count"] > 0).alias("input_presence"),
    )
