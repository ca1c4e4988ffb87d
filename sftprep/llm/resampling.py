"""Resampling a corpus towards a target text collection.

Words are hashed into buckets.  How much more often the target uses a bucket
than the corpus is the bucket's gain, and a document's weight is the sum of the
gains of its features.  Random noise on top makes the highest scores a weighted
sample without replacement.

The cut between drawn and undrawn documents is found without sorting them:
random pivots partition the scores, exact counts say which part holds the cut,
and that part is partitioned again.  Only drawn documents are sorted.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sftprep.llm.storage import stored
from sftprep.llm.words import whole_text

# What separates words: all ASCII characters but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
PIVOTS = 32
LAST = (1 << 63) - 1


def words_of(text: Column) -> Column:
    """The words of a text, ASCII letters in lower case."""
    return F.array_remove(F.split(F.translate(whole_text(text), ascii_uppercase, ascii_lowercase), BETWEEN_WORDS), "")


def feature_buckets(words: Column, longest: int, buckets: int) -> Column:
    """The bucket of every run of 1 to ``longest`` consecutive words, repeats included."""

    def runs(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))

    features = F.concat(words, *[runs(n) for n in range(2, longest + 1)])
    return F.transform(features, lambda f: (F.crc32(f.cast("binary")) % buckets).cast("int"))


def bucket_counts(rows: DataFrame, buckets: int) -> list[int]:
    """How many features each bucket holds."""
    found = rows.select(F.explode("_buckets").alias("bucket")).groupBy("bucket").count().collect()
    counts = {r["bucket"]: r["count"] for r in found}
    return [counts.get(b, 0) for b in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousand times the logarithm of how much more often the target uses each bucket, one added to every count."""
    held, wanted = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1.0) * held / ((s + 1.0) * wanted))) for s, t in zip(corpus, target)]


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(share)))


def cut_key(rows: DataFrame, key: list[str], k: int, seed: int = 0) -> tuple | None:
    """The ``k``-th smallest composite key, counting from 1; None if ``k`` is 0.

    In each round random keys of the part that holds the cut are the pivots,
    and all rows of it are counted as before, at or after each of them.  The
    part shrinks about ``PIVOTS`` times a round.  ``key`` names columns
    without nulls, and ``rows`` must hold ``k`` rows at least.
    """
    if k < 1:
        return None
    whole = F.struct(*key)
    low = high = None
    while True:
        part = rows.select(*key)
        part = part if low is None else part.where(whole > literal(key, low))
        part = part if high is None else part.where(whole < literal(key, high))
        seed += 1
        drawn = part.orderBy(F.xxhash64(F.lit(seed), *key)).limit(PIVOTS).collect()
        pivots = sorted({tuple(r) for r in drawn})
        # Even places lie between pivots, odd ones are the pivots themselves.
        place = sum([(whole >= literal(key, p)).cast("int") + (whole > literal(key, p)).cast("int") for p in pivots], F.lit(0))
        for place, count in sorted(map(tuple, part.groupBy(place.alias("place")).count().collect())):
            if k <= count:
                break
            k -= count
        at, between = divmod(place, 2)
        if between:
            return pivots[at]
        low, high = pivots[at - 1] if at else low, pivots[at] if at < len(pivots) else high


def literal(key: list[str], values: tuple) -> Column:
    return F.struct(*[F.lit(v).alias(name) for name, v in zip(key, values)])


def ranked(rows: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` by the key, from 1; sorted in ranges, so no task sees them all."""
    place = F.monotonically_increasing_id()
    in_order = stored(rows.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("_place", place), "sorted_draw")
    in_order = in_order.withColumn("_range", F.shiftright("_place", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = in_order.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = F.col("_place").bitwiseAND((1 << 33) - 1)
    return in_order.join(ranges, "_range").withColumn("rank", F.col("_before") + inside + 1).drop("_range", "_place", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, id_col: str = "doc_id", text_col: str = "text",
             least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``least_words`` words or more, ``percent`` in a
    hundred are drawn, those with the highest scores; ``rank`` numbers them
    from 1 and is null for all others.  Ties go to the smaller id.  Words are
    runs of digits, ASCII letters in either case, and all characters beyond ASCII.

    A null or empty text has no features and weighs 0.  Rows that repeat an id
    are drawn apart, and a row without id comes last among equal scores.  An
    empty ``target`` is allowed; its text column has the same name.  Other
    columns are ignored.
    """
    def featured(rows: DataFrame) -> DataFrame:
        words = rows.withColumn("_words", words_of(F.col(text_col)))
        return words.withColumns({
            "_fit": F.size("_words") >= least_words, "_buckets": feature_buckets(F.col("_words"), longest, buckets),
        })

    coded = stored(
        featured(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)))
        .select("doc_id", "_fit", "_buckets"), "feature_buckets",
    )
    gains = bucket_gains(bucket_counts(coded, buckets), bucket_counts(featured(target.select(text_col)), buckets))
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")
    scored = stored(
        coded.select(
            "doc_id", "_fit", F.size("_buckets").cast("long").alias("n_features"),
            F.aggregate("_buckets", F.lit(0).cast("long"), lambda total, b: total + F.get(table, b)).alias("weight"),
        ).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
        .withColumns({"_first": -F.col("score"), "_then": F.coalesce("doc_id", F.lit(LAST))}),
        "document_scores",
    )

    key = ["_first", "_then"]
    fit = scored.where("_fit")
    wanted = fit.count() * percent // 100
    cut = cut_key(fit, key, wanted)
    drawn = F.lit(False) if cut is None else F.col("_fit") & (F.struct(*key) <= literal(key, cut))
    columns = ("doc_id", "n_features", "weight", "score")
    # Rows equal in the whole key may reach beyond the cut; they are alike, so the last of them stay undrawn.
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))
    winners = ranked(scored.where(drawn), key).select(*columns, rank.alias("rank"))
    return winners.union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
