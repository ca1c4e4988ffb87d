"""Split assignment over the prepared examples, and checks of the splits."""

from pyspark.sql import DataFrame, SparkSession

from sftprep.operators import splits, stats
from sftprep.plans.records import measured, prepared


def assign_splits_hash(spark: SparkSession, root: str) -> DataFrame:
    """Prepared examples with a split fixed by the md5 of their record id."""
    return splits.assign_splits_hash(prepared(spark, root))


def assign_splits_content_hash(spark: SparkSession, root: str) -> DataFrame:
    """Prepared examples with a split fixed by their content, so equal examples share it."""
    return splits.assign_splits_content_hash(prepared(spark, root))


def assign_splits_random(spark: SparkSession, root: str) -> DataFrame:
    """Prepared examples with a seeded random 80/10/10 split."""
    return splits.assign_splits_random(prepared(spark, root))


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split of one random assignment, computed in the same pass that assigns them."""
    return stats.split_sizes(splits.assign_splits_random(measured(spark, root)))


def split_sizes_hash(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split of the record-id-keyed assignment; an empty split gives 0."""
    return stats.split_sizes(splits.assign_splits_hash(measured(spark, root)))


def describe_lengths_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Length summaries per split, to check that the splits look alike."""
    return stats.describe_lengths_by(splits.assign_splits_hash(prepared(spark, root)), "split")


def input_presence_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Examples with and without context in each split."""
    return stats.input_presence_by(splits.assign_splits_hash(prepared(spark, root)), "split")


def cross_split_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Identical examples that the record-id-keyed split puts in more than one split."""
    return splits.cross_split_duplicates(splits.assign_splits_hash(prepared(spark, root)))


def training_text(spark: SparkSession, root: str) -> DataFrame:
    """Train-split text followed by the end-of-sequence marker, as the model trains on it."""
    hashed = splits.assign_splits_hash(prepared(spark, root))
    return splits.training_examples(hashed).select("record_id", "text")


def replayed_random_split(spark: SparkSession, root: str) -> DataFrame:
    """Prepared examples with the split that a seeded ``randomSplit`` of them gives."""
    return splits.replay_random_split(prepared(spark, root))
