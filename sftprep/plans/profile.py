"""Profiles of the prepared examples: the job's statistics report and more."""

from pyspark.sql import DataFrame, SparkSession

from sftprep.functions.prompts import inference_prompt
from sftprep.operators import prepare, profiles, stats
from sftprep.plans.records import measured, prepared, records
from sftprep.session import work_dir


def describe_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the three word lengths."""
    return stats.describe_lengths(prepared(spark, root))


def length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Prepared examples per ten-word bucket of instruction length, ascending."""
    return stats.length_histogram(measured(spark, root, ("instruction",)))


def length_histograms_all(spark: SparkSession, root: str) -> DataFrame:
    """Ten-word histograms of all three lengths, keyed by field and bucket."""
    return stats.length_histograms(prepared(spark, root))


def input_presence(spark: SparkSession, root: str) -> DataFrame:
    """Prepared examples with and without context ('true' / 'false')."""
    return stats.input_presence(prepared(spark, root))


def eda_report(spark: SparkSession, root: str) -> DataFrame:
    """The statistics document the batch job writes, as one typed row."""
    return stats.eda_report(prepared(spark, root))


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of the three lengths, from bounded sketches."""
    return stats.approx_quantiles(prepared(spark, root))


def report_from_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts, response lengths and distinct prompts, from one stored profile per day."""
    path = work_dir(spark, "daily_profiles")
    examples = prepare.prepare_records(records(spark, root, ("created_at", "instruction", "input", "output")))
    profiles.daily_profiles(examples.withColumn("prompt", inference_prompt())).write.parquet(path)
    return profiles.monthly_report(spark.read.parquet(path))
