"""Streaming sources: tables as file streams, landed JSON files as they land."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sftprep.sources.records import with_text


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or glob) read as a stream of its files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def single_table_glob(table_file: str) -> str:
    """A glob matching exactly one Parquet file, so a one-file table can be streamed."""
    head, _, name = table_file.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


# Default bound on landed files per micro-batch, so a backlog is worked
# off in batches of a predictable size instead of one huge first batch.
FILES_PER_TRIGGER = 1000
FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def landed_file_stream(
    spark: SparkSession,
    landing: str,
    base: str | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    pattern: str = "*.json",
) -> DataFrame:
    """Landed files as a stream of (file_path, content) rows, oldest file first.

    Files are taken in modification-time order.  ``maxFileAge`` is lifted so
    that a file landing late, with an older time than files already read,
    is still picked up.  ``file_path`` is relative to ``base`` when given.

    Spark lists each batch's files again, with a task for each.  For batches of
    many thousand files, lower the session's
    ``spark.sql.sources.parallelPartitionDiscovery.parallelism``.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_COLUMNS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .option("maxFileAge", "36500d")
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = with_text(reader.load(landing))
    if not base:
        return files
    prefix = base.rstrip("/").removeprefix("file:")
    return files.withColumn("file_path", F.regexp_replace("file_path", "^(file:)?(//)?" + re.escape(prefix) + "/", ""))
