"""Small daily profiles of prepared examples, from which any period can be reported.

A profile holds a count for each response length, of which the length filter
leaves a fixed number, and a sketch of the distinct prompts.  Both can be
merged, so late records only change the profile of their own day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketches of 2^12 registers are off by 1.6 % as a rule.
SKETCH_BITS = 12


def _merged(rows: DataFrame, key: str) -> DataFrame:
    """One profile for each value of ``key`` from rows of ``output_len, n, prompts``."""
    by_length = rows.groupBy(key, "output_len").agg(F.sum("n").alias("n"), F.hll_union_agg("prompts").alias("prompts"))
    lengths = F.map_from_entries(F.sort_array(F.collect_list(F.struct("output_len", "n"))))
    return by_length.groupBy(key).agg(lengths.alias("lengths"), F.hll_union_agg("prompts").alias("prompts"))


def _by_length(profiles: DataFrame, key: Column, name: str) -> DataFrame:
    """The counts of profiles as rows; the first of each carries its sketch, the others an empty one."""
    entries = profiles.select(key.alias(name), "prompts", F.posexplode(F.map_entries("lengths")).alias("at", "entry"))
    empty = profiles.sparkSession.range(1).select(F.hll_sketch_agg(F.lit(None).cast("string"), SKETCH_BITS)).first()[0]
    prompts = F.when(F.col("at") == 0, F.col("prompts")).otherwise(F.lit(bytes(empty)))
    return entries.select(name, F.col("entry.key").alias("output_len"), F.col("entry.value").alias("n"), prompts.alias("prompts"))


def daily_profiles(examples: DataFrame) -> DataFrame:
    """``day, lengths, prompts`` of examples with ``created_at, output_len, prompt``; those without a time share a null day."""
    day = F.to_date("created_at").alias("day")
    counted = examples.groupBy(day, "output_len").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("prompt", SKETCH_BITS).alias("prompts")
    )
    return _merged(counted, "day")


def merge_profiles(stored: DataFrame, added: DataFrame) -> DataFrame:
    """The stored profiles brought up to date with those of records that came since."""
    return _merged(_by_length(stored.unionByName(added), F.col("day"), "day"), "day")


def length_at(lengths: Column, share: float) -> Column:
    """The smallest length that at least this share of the counted rows does not exceed."""
    entries = F.map_entries(lengths)
    total = F.aggregate(entries, F.lit(0).cast("bigint"), lambda sum_, e: sum_ + e["value"])
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("int").alias("length"))

    def step(acc: Column, e: Column) -> Column:
        seen = acc["seen"] + e["value"]
        return F.struct(seen.alias("seen"), F.coalesce(acc["length"], F.when(seen >= share * total, e["key"])).alias("length"))

    return F.aggregate(entries, start, step, lambda acc: acc["length"])


def monthly_report(profiles: DataFrame) -> DataFrame:
    """Examples, response lengths and distinct prompts of every month, from daily profiles alone."""
    months = _merged(_by_length(profiles, F.to_date(F.trunc("day", "month")), "month"), "month")
    entries = F.map_entries("lengths")
    n = F.aggregate(entries, F.lit(0).cast("bigint"), lambda sum_, e: sum_ + e["value"])
    words = F.aggregate(entries, F.lit(0).cast("bigint"), lambda sum_, e: sum_ + e["key"] * e["value"])
    return months.select(
        "month", n.alias("examples"), (words / n).alias("mean_output_len"),
        F.hll_sketch_estimate("prompts").alias("distinct_prompts"),
        length_at(F.col("lengths"), 0.5).alias("median_output_len"), length_at(F.col("lengths"), 0.99).alias("p99_output_len"),
    )
