"""Streaming jobs over the record and completion tables, run until their input is used up."""

from pyspark.sql import DataFrame, SparkSession

from sftprep.plans.tokens import vocab
from sftprep.session import work_dir
from sftprep.sources.tables import table_path
from sftprep.streaming import jobs
from sftprep.streaming.sources import FILES_PER_TRIGGER, single_table_glob, table_stream


def _stream_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = table_path(root, name)
    return table_stream(spark, single_table_glob(path), spark.read.parquet(path).schema, FILES_PER_TRIGGER)


def stream_prepare_records(spark: SparkSession, root: str) -> DataFrame:
    """Prepared examples appended to a sink as records stream in; the sink read back."""
    area = work_dir(spark, "stream_prepare_records")
    q = jobs.stream_prepare_records(
        _stream_of(spark, root, "instruction_records"), f"{area}/sink", f"{area}/checkpoint"
    )
    jobs.finish(q)
    return spark.read.parquet(f"{area}/sink")


def stream_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Running instruction-length histogram over streamed records, kept in checkpointed state."""
    area = work_dir(spark, "stream_length_histogram")
    q = jobs.stream_length_histogram(
        _stream_of(spark, root, "instruction_records"), f"{area}/table", f"{area}/checkpoint"
    )
    jobs.finish(q)
    return spark.read.parquet(f"{area}/table").orderBy("bucket")


def stream_decode_generations(spark: SparkSession, root: str) -> DataFrame:
    """Completions decoded as they are logged and appended to a sink, read back at the end."""
    area = work_dir(spark, "stream_decode_generations")
    q = jobs.stream_decode_generations(
        _stream_of(spark, root, "generations"), vocab(spark, root), f"{area}/sink", f"{area}/checkpoint"
    )
    jobs.finish(q)
    return spark.read.parquet(f"{area}/sink")
