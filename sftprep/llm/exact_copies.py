"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A new batch is
reduced to one row per distinct text, joined to the index by a sort-merge
anti-join that moves only the batch, and what the index lacks is appended.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftprep.llm.storage import stored
from sftprep.llm.words import single_spaced

BUCKETS = 64


def open_index(spark: SparkSession, path: str, buckets: int = BUCKETS) -> str:
    """Name of the index table kept in folder ``path``; an empty one is made if there is none.

    ``buckets`` must stay the same for the life of an index.  For a large
    corpus choose it so that a bucket (48 bytes a text) fits a task.
    """
    name = "text_digests_" + hashlib.md5(path.encode()).hexdigest()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def close_index(spark: SparkSession, index: str) -> None:
    """Take the index out of the session's catalog; its files stay, and ``open_index`` finds them again."""
    spark.sql(f"DROP TABLE {index}")


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a batch to the index and say which of its documents stay.

    Texts are equal when they are identical after each run of white space
    became one space; null counts as empty.  Returns one row per input row:
    ``doc_id``, ``keep_id`` (the document that holds the text: one of an
    earlier batch, or else the smallest id of this one), ``group_size`` (rows
    of this batch with the text), ``kept`` and ``digest`` (SHA-256).

    Other columns are ignored.  Rows that repeat an id with the same text
    share one outcome.  A row without id stays only if no row with an id has
    its text.  An empty batch gives no rows.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(single_spaced(F.col(text_col)), 256))
    rows = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), digest.alias("digest")), "digests")
    texts = stored(
        rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "distinct_texts",
    )
    fresh = texts.join(spark.table(index).hint("merge"), "digest", "left_anti")
    fresh.select("digest", "keep_id").write.insertInto(index)

    holders = texts.drop("keep_id").join(spark.table(index).hint("merge"), "digest")
    found = rows.join(stored(holders, "text_holders"), "digest")
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
